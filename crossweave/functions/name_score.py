"""Name similarity weights, and a single-pair scorer for tasks that cannot batch their pairs in advance."""

from operator import eq

from crossweave.functions.workers import register_pickle_by_value

register_pickle_by_value(__name__)

# Score weights in percent, and the length ratio above which window matches get the lower weight.
WORD_WEIGHT = 95
WINDOW_WEIGHT = 90
FAR_WINDOW_WEIGHT = 60
FAR_LENGTH_RATIO = 8


def name_score(a: str, b: str) -> int:
    """Return the similarity score of two normalized names. The result matches `operators.scoring`."""
    if (full_ratio := _lcs_ratio(a, b)) >= WORD_WEIGHT:
        return full_ratio
    min_len, max_len = sorted((len(a), len(b)))
    ratio_fn, weight = _lcs_ratio, 100
    if 2 * max_len >= 3 * min_len:
        ratio_fn, weight = _best_window_ratio, (
            FAR_WINDOW_WEIGHT if max_len > FAR_LENGTH_RATIO * min_len else WINDOW_WEIGHT
        )
    words_a = sorted(a.split())
    words_b = sorted(b.split())
    common_words = set(words_a) & set(words_b)
    shared, set_a, set_b = (
        " ".join(sorted(common_words) + sorted(set(words) - common_words))
        for words in (common_words, words_a, words_b)
    )
    variant_pairs = {
        (" ".join(words_a), " ".join(words_b)),
        (set_a, set_b),
        (shared, set_a),
        (shared, set_b),
    }
    weighted_score = weight * max(
        100 * ratio_fn(a, b),
        WORD_WEIGHT * max(ratio_fn(*pair) for pair in variant_pairs),
    )
    return round(max(10000 * full_ratio, weighted_score) / 10000)


def _lcs_ratio(a: str, b: str) -> int:
    """Return the longest common subsequence (LCS) ratio.

    A common prefix or suffix, such as the stem of a name cluster, is always part of some LCS, so it is trimmed first.
    """
    prefix_len = _common_prefix_length(a, b)
    reversed_a = a[prefix_len:][::-1]
    reversed_b = b[prefix_len:][::-1]
    suffix_len = _common_prefix_length(reversed_a, reversed_b)
    return round(
        200
        * (
            prefix_len
            + suffix_len
            + _lcs_length(reversed_a[suffix_len:], reversed_b[suffix_len:])
        )
        / max(len(a) + len(b), 1)
    )


def _common_prefix_length(a: str, b: str) -> int:
    return [*map(eq, a, b), False].index(False)


def _lcs_length(a: str, b: str) -> int:
    """Compute the LCS length with a bit-parallel algorithm that uses one bit per character of `a`."""
    char_masks = {}
    for index, char in enumerate(a):
        char_masks[char] = char_masks.get(char, 0) | 1 << index
    unmatched = full_mask = (1 << len(a)) - 1
    for char in b:
        matched = unmatched & char_masks.get(char, 0)
        unmatched = (unmatched + matched | unmatched - matched) & full_mask
    return len(a) - unmatched.bit_count()


def _best_window_ratio(a: str, b: str) -> int:
    shorter, longer = sorted((a, b), key=len)
    return max(
        (
            _lcs_ratio(shorter, longer[start : start + len(shorter)])
            for start in range(len(longer))
        ),
        default=0,
    )
