"""Brute-force reference implementations of the jobs in plain Python, evaluated row by row and pair by pair."""

import re
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache, cached_property, lru_cache
from pathlib import Path

import pyarrow.parquet as pq

TARGETS = ("platts", "gppd")
ID_COLUMNS = {
    "entso": "entso_unit_id",
    "platts": "platts_unit_id",
    "gppd": "gppd_plant_id",
}
REQUIRED_COLUMNS = {
    "entso": "entso_unit_id unit_capacity unit_fuel country unit_name plant_name plant_capacity".split(),
    "platts": "platts_unit_id platts_plant_id plant_name country unit_fuel".split(),
    "gppd": "gppd_plant_id plant_name country_long plant_primary_fuel platts_plant_id".split(),
}
NULL_VALUES = {"", "NA", "N/A", "NULL", "null", "NaN", "nan"}


@cache
def _compile_like_pattern(pattern):
    regex = "".join(
        {"_": ".", "%": ".*"}.get(char, re.escape(char)) for char in pattern.strip("%")
    )
    return re.compile(regex, re.ASCII | re.IGNORECASE | re.DOTALL)


def contains(text, pattern):
    return bool(text and pattern and _compile_like_pattern(pattern).search(text))


def overlaps(a, b):
    return contains(a, b) or contains(b, a)


def same_block(a, b):
    return (
        bool(a["unit_fuel"])
        and a["unit_fuel"] == b["unit_fuel"]
        and overlaps(a["country"], b["country"])
    )


def matches(a, b):
    return same_block(a, b) and overlaps(a["plant_name"], b["plant_name"])


@cache
def clean(name):
    return re.sub(r"\W", " ", re.sub("[\x80-\xff]", "", name or "")).lower().strip(" ")


@lru_cache(maxsize=8)
def _places(text):
    position_masks = defaultdict(int)
    for index, char in enumerate(text):
        position_masks[char] |= 1 << index
    return position_masks


def lcs_length(a, b):
    """Return the longest common subsequence length, encoding each DP table row as a bit vector of its increments."""
    position_masks, row_bits = _places(a), 0
    for char in b:
        candidate_bits = row_bits | position_masks[char]
        row_bits = candidate_bits & ~(candidate_bits - (row_bits << 1 | 1))
    return row_bits.bit_count()


def ratio(a, b):
    return round(200 * lcs_length(a, b) / (len(a) + len(b))) if a and b else 0


def window_ratio(a, b):
    shorter, longer = sorted((a, b), key=len)
    if shorter and shorter in longer:
        return 100
    return max(
        (
            ratio(shorter, longer[start : start + len(shorter)])
            for start in range(len(longer))
        ),
        default=0,
    )


def _word_ratio(scorer, a, b):
    words_a, words_b = set(a.split()), set(b.split())
    shared = sorted(words_a & words_b)
    common, full_a, full_b = (
        " ".join(shared + sorted(rest))
        for rest in ([], words_a - words_b, words_b - words_a)
    )
    if scorer(common, full_a) == 100:
        return 100
    token_sorted = (" ".join(sorted(text.split())) for text in (a, b))
    return max(
        scorer(*token_sorted),
        scorer(common, full_a),
        scorer(common, full_b),
        scorer(full_a, full_b),
    )


@cache
def score(first, second):
    a, b = clean(first), clean(second)
    if not a or not b:
        return 0
    length_ratio = Fraction(max(len(a), len(b)), min(len(a), len(b)))
    word_weight = Fraction(95, 100)
    if length_ratio < 1.5:
        return round(max(ratio(a, b), word_weight * _word_ratio(ratio, a, b)))
    weight = Fraction(6 if length_ratio > 8 else 9, 10)
    return round(
        max(
            ratio(a, b),
            weight * window_ratio(a, b),
            word_weight * weight * _word_ratio(window_ratio, a, b),
        )
    )


_LETTER_BITS = defaultdict(lambda: 1 << len(_LETTER_BITS))


@cache
def _letter_signature(name):
    """Return a bitmask of letter occurrences, the total length of the distinct words, and the cleaned name's length."""
    words = clean(name).split()
    bits = sum(
        _LETTER_BITS[letter, n]
        for letter, count in Counter("".join(words)).items()
        for n in range(count)
    )
    return bits, len("".join(set(words))), len(clean(name))


def score_above_cutoff(first, second):
    """Return the score if it is at least 90, else 0. Skip scoring for names with few letters in common."""
    (a, size_a, length_a), (b, size_b, length_b) = _letter_signature(
        first
    ), _letter_signature(second)
    if 4 * (a & b).bit_count() < 3 * min(size_a, size_b) or max(
        length_a, length_b
    ) > 8 * min(length_a, length_b):
        return 0
    return score(first, second) if score(first, second) >= 90 else 0


def first_rows(rows, key="id"):
    first_by_key = {}
    for row in rows:
        first_by_key.setdefault(row[key], row)
    return list(first_by_key.values())


def crosswalk(anchor, platts, gppd):
    """Link each anchor unit to a Platts ID and a GPPD ID. Rows must be sorted by `pos`."""
    gppd_ids_by_plant = defaultdict(list)
    for row in gppd:
        gppd_ids_by_plant[row["platts_plant_id"]].append(row["id"])
    gppd_ids_by_plant.pop(None, None)
    bridge = [
        (row["id"], gppd_id)
        for row in platts
        for gppd_id in gppd_ids_by_plant[row["platts_plant_id"]]
    ]
    links = []
    for unit in first_rows(anchor):
        platts_id, gppd_id = (
            next((row["id"] for row in rows if matches(unit, row)), None)
            for rows in (platts, gppd)
        )
        linked_platts_id = (
            next((a for a, b in bridge if b == gppd_id), None)
            if gppd_id and not platts_id
            else platts_id
        )
        linked_gppd_id = (
            next((b for a, b in bridge if a == platts_id), None)
            if platts_id and not gppd_id
            else gppd_id
        )
        links.append((unit["id"], linked_platts_id, linked_gppd_id))
    return links


def top_row_indices(scores, names, limit=5):
    """Return the indices of the top-scoring `names`. `scores` contains only the names that meet the cutoff."""
    indices = [index for index, name in enumerate(names) if name in scores]
    return sorted(indices, key=lambda index: -scores[names[index]])[:limit]


def canonical_names(anchor_names, names, scores_by_anchor, sequential, limit=5):
    """Canonicalize `names`. `scores_by_anchor` maps each anchor name to the scores of names that meet the cutoff."""
    result = list(names)
    for anchor_name in filter(None, anchor_names):
        candidates = result if sequential else names
        matched = {
            candidates[index]
            for index in top_row_indices(
                scores_by_anchor[anchor_name], candidates, limit
            )
        }
        result = [
            anchor_name if name in matched else current
            for name, current in zip(candidates, result)
        ]
    return result


def connected_components(nodes, edges):
    """Map each node to the list of nodes in its connected component."""
    cluster_by_node = {node: [node] for node in nodes}
    for a, b in edges:
        if cluster_by_node[a] is not cluster_by_node[b]:
            smaller, larger = sorted((cluster_by_node[a], cluster_by_node[b]), key=len)
            larger += smaller
            cluster_by_node.update(dict.fromkeys(smaller, larger))
    return cluster_by_node


def row_clusters(rows):
    """Map each row of the three registries to its cluster, identifying rows by (registry, position)."""

    def node_id(row):
        return row["registry"], row["pos"]

    targets = rows["platts"] + rows["gppd"]
    edges = [
        (node_id(unit), node_id(row))
        for unit in rows["entso"]
        for row in targets
        if matches(unit, row)
    ]
    first_node_by_key = {}
    for row in rows["entso"] + targets:
        join_keys = [(row["registry"], row["id"]), ("key", row.get("platts_plant_id"))]
        edges += [
            (node_id(row), first_node_by_key.setdefault(key, node_id(row)))
            for key in join_keys
            if key[1]
        ]
    return connected_components(map(node_id, rows["entso"] + targets), edges)


def greedy_pairs(pairs):
    """Return a greedy one-to-one matching of (left, right, gap) candidates, smallest gap first and nulls last."""
    used_left, used_right, accepted = set(), set(), []
    for left, right, gap in sorted(
        pairs, key=lambda pair: (pair[2] is None, pair[2] or 0, pair[0], pair[1])
    ):
        if left not in used_left and right not in used_right:
            used_left.add(left)
            used_right.add(right)
            accepted.append((left, right, gap))
    return accepted


def gap(a, b):
    return None if a is None or b is None else abs(a - b)


def parse_csv_line(line):
    """Split a CSV line into cells, or return None if it violates RFC 4180 quoting."""
    cells, state = [""], "start"
    for char in line:
        if state == "quoted" and char == '"':
            state = "closed"
        elif state == "quoted" or (state == "closed" and char == '"'):
            cells[-1] += char
            state = "quoted"
        elif char == ",":
            cells.append("")
            state = "start"
        elif state == "start" and char == '"':
            state = "quoted"
        elif state == "closed" or char == '"':
            return None
        else:
            cells[-1] += char
            state = "plain"
    return None if state == "quoted" else cells


def _parse_number(cell):
    digits = (cell[1:] if cell[0] in "+-" else cell).replace(".", "", 1) if cell else ""
    return float(cell) if digits.isascii() and digits.isdigit() else None


def _normalize_columns(registry, row):
    aliases = (
        {"country": row.get("country_long"), "unit_fuel": row.get("plant_primary_fuel")}
        if registry == "gppd"
        else {}
    )
    return {**row, **aliases, "id": row.get(ID_COLUMNS[registry]), "registry": registry}


class Expected:
    """Expected job outputs for one data directory, as lists of tuples in each job's column order."""

    def __init__(self, data_dir):
        self.data_dir = Path(data_dir)

    def table(self, name):
        rows = pq.read_table(self.data_dir / f"{name}.parquet").to_pylist()
        normalized = [
            {key: None if value == "" else value for key, value in row.items()}
            for row in rows
        ]
        return sorted(normalized, key=lambda row: next(iter(row.values())))

    @cached_property
    def rows(self):
        return {
            name: [_normalize_columns(name, row) for row in self.table(name)]
            for name in ID_COLUMNS
        }

    @cached_property
    def units(self):
        return first_rows(self.rows["entso"])

    def names(self, *registries):
        return [
            row["plant_name"] for registry in registries for row in self.rows[registry]
        ]

    @cached_property
    def similar(self):
        """Map each anchor name to the scores of all names that score at least 90 against it."""
        names = set(self.names(*ID_COLUMNS))
        return {
            a: {
                b: similarity for b in names if (similarity := score_above_cutoff(a, b))
            }
            for a in set(self.names("entso"))
        }

    @cached_property
    def files(self):
        lines_by_file = defaultdict(list)
        for line in self.table("registry_lines"):
            if line["registry"] in ID_COLUMNS:
                lines_by_file[line["registry"], line["file_name"]] += (
                    [line] if line["raw_line"] else []
                )
        files = []
        for (registry, name), lines in lines_by_file.items():
            header = (
                lines
                and parse_csv_line(lines[0]["raw_line"].removeprefix("\ufeff"))
                or []
            )
            missing = sorted(set(REQUIRED_COLUMNS[registry]) - set(header))
            status = (
                "empty" if not lines else "missing_columns" if missing else "usable"
            )
            files.append((registry, name, status, missing, header, lines[1:]))
        return files

    @cached_property
    def data_lines(self):
        parsed = []
        for registry, _, status, _, header, lines in self.files:
            for line in lines if status == "usable" else []:
                cells = parse_csv_line(line["raw_line"])
                values = {
                    name: None if cell in NULL_VALUES else cell
                    for name, cell in [*zip(header, cells or [])][::-1]
                }
                numbers = {
                    name: _parse_number(values.get(name))
                    for name in ("unit_capacity", "plant_capacity")
                }
                error_checks = {
                    "bad_quoting": cells is None,
                    "too_few_cells": len(cells or []) < len(header),
                    "too_many_cells": len(cells or []) > len(header),
                    "bad_number": any(
                        values.get(name) and value is None
                        for name, value in numbers.items()
                    ),
                }
                error = next(
                    (name for name, failed in error_checks.items() if failed), None
                )
                parsed.append(
                    _normalize_columns(
                        registry, {**values, **numbers, **line, "flaw": error}
                    )
                )
        return sorted(parsed, key=lambda line: line["line_id"])

    def records(self, *registries):
        parsed = (
            line
            for line in self.data_lines
            if line["registry"] in registries and line["flaw"] != "bad_quoting"
        )
        return [defaultdict(lambda: None, line) for line in parsed]

    def validate_registry_files(self):
        return [(*file[:4], len(file[5])) for file in self.files]

    def read_registry_csv(self):
        columns = """line_id registry id plant_name country unit_fuel platts_plant_id unit_name
                     unit_capacity plant_capacity"""
        return [
            tuple(record[name] for name in columns.split())
            for record in self.records(*ID_COLUMNS)
        ]

    def load_anchor_csv(self):
        return [
            tuple(row[name] for name in ["line_id", *REQUIRED_COLUMNS["entso"]])
            for row in self.records("entso")
        ]

    def quarantine_bad_lines(self):
        columns = ["line_id", "registry", "file_name", "flaw", "raw_line"]
        return [
            tuple(line[name] for name in columns)
            for line in self.data_lines
            if line["flaw"]
        ]

    def export_registry_csv(self):
        return [
            tuple(None if value in NULL_VALUES else value for value in row.values())
            for row in self.table("entso")
        ]

    def link_csv_files(self):
        return crosswalk(*map(self.records, ID_COLUMNS))

    def stream_link_anchor_files(self):
        anchors_by_file = defaultdict(list)
        for record in self.records("entso"):
            anchors_by_file[record["file_name"]].append(record)
        targets = [*map(self.records, TARGETS)]
        return [
            (name, *link)
            for name, anchor in anchors_by_file.items()
            for link in crosswalk(anchor, *targets)
        ]

    def score_name_pairs(self):
        return [
            (pair["pair_id"], score(pair["entso_name"], pair["gppd_name"]))
            for pair in self.table("review_pairs")
        ]

    def score_cutoff_sweep(self):
        scores = dict(self.score_name_pairs())
        labelled = [
            pair for pair in self.table("review_pairs") if pair["is_match"] is not None
        ]
        positives = sum(pair["is_match"] for pair in labelled)
        sweep = []
        for cutoff in range(101):
            labels = [
                pair["is_match"]
                for pair in labelled
                if scores[pair["pair_id"]] >= cutoff
            ]
            true_positives = sum(labels)
            sweep.append(
                (
                    cutoff,
                    len(labels),
                    true_positives,
                    *(
                        true_positives / n if n else None
                        for n in (len(labels), positives)
                    ),
                )
            )
        return sweep

    def similarity_join(self):
        names_by_target = {target: set(self.names(target)) for target in TARGETS}
        pairs = [
            (a, b, similarity)
            for a, scores in self.similar.items()
            for b, similarity in scores.items()
        ]
        return [
            (target, a, b, similarity)
            for target in TARGETS
            for a, b, similarity in pairs
            if b in names_by_target[target]
        ]

    def top_matches(self):
        results = []
        for target in TARGETS:
            names = self.names(target)
            for name, scores in self.similar.items():
                for rank, index in enumerate(top_row_indices(scores, names), 1):
                    row = self.rows[target][index]
                    results.append(
                        (
                            target,
                            name,
                            rank,
                            row["pos"],
                            row["plant_name"],
                            scores[row["plant_name"]],
                        )
                    )
        return results

    def _renamed(self, target, sequential):
        names = canonical_names(
            self.names("entso"), self.names(target), self.similar, sequential
        )
        return [
            {**row, "plant_name": name, "was": row["plant_name"]}
            for row, name in zip(self.rows[target], names)
        ]

    def _canonical(self, sequential):
        rows = (row for target in TARGETS for row in self._renamed(target, sequential))
        return [
            (
                row["registry"],
                row["pos"],
                row["plant_name"],
                row["plant_name"] != row["was"],
            )
            for row in rows
        ]

    def canonicalize_snapshot(self):
        return self._canonical(sequential=False)

    def canonicalize_sequential(self):
        return self._canonical(sequential=True)

    def fuzzy_rewrite_log(self):
        rows = (
            row for target in TARGETS for row in self._renamed(target, sequential=True)
        )
        rewrites = Counter(
            (row["registry"], row["was"], row["plant_name"]) for row in rows
        )
        return [
            (target, a, b, n, score(a, b), score(a, b) < 90)
            for (target, a, b), n in rewrites.items()
            if a != b
        ]

    def link_registries(self):
        return crosswalk(*self.rows.values())

    def link_registries_snapshot(self):
        return crosswalk(
            self.units, *(self._renamed(target, sequential=False) for target in TARGETS)
        )

    def link_registries_fuzzy(self):
        return crosswalk(
            self.units, *(self._renamed(target, sequential=True) for target in TARGETS)
        )

    def fuzzy_gain_report(self):
        return [
            (
                baseline[0],
                target,
                old,
                new,
                "gained" if old is None else "lost" if new is None else "changed",
            )
            for baseline, fuzzy in zip(
                self.link_registries(), self.link_registries_fuzzy()
            )
            for target, old, new in zip(TARGETS, baseline[1:], fuzzy[1:])
            if old != new
        ]

    def link_in_tiers(self):
        links = []
        for unit in self.units:
            name, scores = unit["plant_name"], self.similar[unit["plant_name"]]
            for target in TARGETS:
                rows = [
                    row
                    for row in self.rows[target]
                    if row["id"] and same_block(unit, row)
                ]
                names = [row["plant_name"] for row in rows]
                candidates = [
                    (row["id"], "same")
                    for row in rows
                    if clean(name) and clean(name) == clean(row["plant_name"])
                ]
                candidates += [
                    (row["id"], "overlap")
                    for row in rows
                    if overlaps(name, row["plant_name"])
                ]
                candidates += [
                    (rows[index]["id"], "fuzzy")
                    for index in top_row_indices(scores, names)
                ]
                links.append((unit["id"], target, *(candidates + [(None, "none")])[0]))
        return links

    def _plants(self):
        return [plant for plant in first_rows(self.rows["gppd"]) if plant["id"]]

    def suggest_for_unmatched(self):
        plants, suggestions = self._plants(), []
        for unit, (_, _, gppd_id) in zip(self.units, self.link_registries()):
            scores = {} if gppd_id else self.similar[unit["plant_name"]]
            candidates = [
                (
                    plant["id"],
                    scores[plant["plant_name"]],
                    overlaps(unit["country"], plant["country"]),
                    bool(unit["unit_fuel"]) and unit["unit_fuel"] == plant["unit_fuel"],
                )
                for plant in plants
                if plant["plant_name"] in scores
            ]
            candidates.sort(key=lambda row: (-row[2], -row[3], -row[1]))
            suggestions += [
                (unit["id"], rank, *row) for rank, row in enumerate(candidates[:3], 1)
            ]
        return suggestions

    def duplicate_plants(self):
        blocks = defaultdict(list)
        for plant in self._plants():
            if plant["country"] and plant["unit_fuel"]:
                blocks[plant["country"], plant["unit_fuel"]].append(plant)
        return [
            (
                a["id"],
                b["id"],
                similarity,
                bool(a["platts_plant_id"])
                and a["platts_plant_id"] == b["platts_plant_id"],
            )
            for block in blocks.values()
            for index, a in enumerate(block, 1)
            for b in block[index:]
            if (similarity := score_above_cutoff(a["plant_name"], b["plant_name"]))
        ]

    def stream_canonicalize_names(self):
        reversed_anchors = list(dict.fromkeys(self.names("entso")[::-1]))
        rewritten = []
        for change in first_rows(self.table("gppd_changes"), "change_id"):
            name = change["plant_name"]
            scored = (
                (anchor, similarity)
                for anchor in reversed_anchors
                if (similarity := score_above_cutoff(anchor, name))
            )
            if not change["is_delete"]:
                rewritten.append(
                    (
                        change["change_id"],
                        change["gppd_plant_id"],
                        name,
                        *next(scored, (name, None)),
                    )
                )
        return rewritten

    def name_clusters(self):
        edges = ((a, b) for a, scores in self.similar.items() for b in scores)
        clusters = connected_components(filter(None, self.names(*ID_COLUMNS)), edges)
        return [
            (name, min(cluster), len(cluster)) for name, cluster in clusters.items()
        ]

    def plant_clusters(self):
        return [
            (*member, *min(cluster), len(cluster))
            for member, cluster in row_clusters(self.rows).items()
        ]

    def _after_changes(self, registry):
        changes = sorted(
            self.table(f"{registry}_changes"),
            key=lambda change: (change["changed_at"], change["change_id"]),
        )
        rows = [
            {**_normalize_columns(registry, change), "pos": 2**64 + n}
            for n, change in enumerate(changes)
        ]
        latest_by_id = {row["id"]: row for row in rows if row["id"]}
        unchanged = [
            row for row in self.rows[registry] if row["id"] not in latest_by_id
        ]
        return unchanged + [
            row for row in latest_by_id.values() if not row["is_delete"]
        ]

    def maintain_cluster_ids(self):
        def cluster_records(rows):
            record_by_node = {
                (name, row["pos"]): (name, row["id"])
                for name in rows
                for row in rows[name]
                if row["id"]
            }
            node_clusters = {
                id(cluster): cluster for cluster in row_clusters(rows).values()
            }.values()
            clusters = (
                frozenset(
                    record_by_node[node] for node in cluster if node in record_by_node
                )
                for cluster in node_clusters
            )
            return {record: cluster for cluster in clusters for record in cluster}

        def find_max_overlap(cluster, cluster_by_record):
            overlapping = [
                cluster_by_record[record]
                for record in sorted(cluster)
                if record in cluster_by_record
            ]
            return max(overlapping, key=Counter(overlapping).get, default=None)

        old = cluster_records(self.rows)
        new = cluster_records(
            {
                **self.rows,
                **{name: self._after_changes(name) for name in ("entso", "gppd")},
            }
        )
        old_ids = {
            cluster: ":".join(["1", *min(cluster)]) for cluster in set(old.values())
        }
        new_ids = {}
        for cluster in set(new.values()):
            reuses_id = (
                predecessor := find_max_overlap(cluster, old)
            ) and find_max_overlap(predecessor, new) == cluster
            new_ids[cluster] = (
                old_ids[predecessor] if reuses_id else ":".join(["2", *min(cluster)])
            )
        return [
            (*record, old_ids.get(old.get(record)), new_ids.get(new.get(record)))
            for record in old | new
        ]

    def assign_units_one_to_one(self):
        targets = {
            row["pos"]: row for row in first_rows(self.rows["platts"]) if row["id"]
        }
        accepted = greedy_pairs(
            (unit["pos"], row["pos"], gap(unit["unit_capacity"], row["unit_capacity"]))
            for unit in self.units
            for row in targets.values()
            if matches(unit, row)
        )
        assignments = {
            left: (targets[right]["id"], capacity_gap)
            for left, right, capacity_gap in accepted
        }
        return [
            (unit["id"], *assignments.get(unit["pos"], (None, None)))
            for unit in self.units
        ]

    def estimate_match_rate(self):
        rates = []
        for target in TARGETS:
            direct_count = fuzzy_count = 0
            for unit in self.units:
                names = {
                    row["plant_name"]
                    for row in self.rows[target]
                    if same_block(unit, row)
                }
                matched = any(overlaps(unit["plant_name"], name) for name in names)
                direct_count += matched
                fuzzy_count += not matched and not names.isdisjoint(
                    self.similar[unit["plant_name"]]
                )
            total = len(self.units)
            rates.append(
                (
                    target,
                    total,
                    *(
                        count / total if total else None
                        for count in (direct_count, fuzzy_count)
                    ),
                )
            )
        return rates

    def learn_match_weights(self):
        def agreement_pattern(pair):
            min_capacity, max_capacity = sorted(
                (pair["entso_capacity"] or 0, pair["gppd_capacity"] or 0)
            )
            return (
                overlaps(pair["entso_name"], pair["gppd_name"]),
                overlaps(pair["entso_country"], pair["gppd_country"]),
                bool(pair["entso_fuel"]) and pair["entso_fuel"] == pair["gppd_fuel"],
                min_capacity > 0 and max_capacity <= 2 * min_capacity,
            )

        def joint_prob(prior, agreement_probs, pattern):
            for prob, agrees in zip(agreement_probs, pattern):
                prior *= prob if agrees else 1 - prob
            return prior

        def clipped_mean(values, weights):
            return min(
                0.999,
                max(0.001, sum(v * w for v, w in zip(values, weights)) / sum(weights)),
            )

        patterns = [*map(agreement_pattern, self.table("review_pairs"))]
        m, u, match_prior = [0.9] * 4, [0.1] * 4, 0.5
        for _ in range(20 if patterns else 0):
            joint = [
                (
                    joint_prob(match_prior, m, pattern),
                    joint_prob(1 - match_prior, u, pattern),
                )
                for pattern in patterns
            ]
            p_match, p_nonmatch = (
                [pair[side] / sum(pair) for pair in joint] for side in (0, 1)
            )
            m, u = (
                [clipped_mean(column, weights) for column in zip(*patterns)]
                for weights in (p_match, p_nonmatch)
            )
            match_prior = clipped_mean(p_match, [1] * len(patterns))
        return [
            (*row, match_prior)
            for row in zip(["name", "country", "fuel", "capacity"], m, u)
        ]
