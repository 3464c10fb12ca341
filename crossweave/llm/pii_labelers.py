"""Regex detectors that extract candidate PII spans, and the labeling functions that vote on them.

A labeler is a SQL predicate over a candidate's `value` and the text `before` and `after` it. All patterns use
possessive quantifiers and match only from the start of a run of their characters, so they take linear time on any input.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from crossweave.functions.sql import literal
from crossweave.llm.columns import build_phrase_regex, let_binding_sql

FOR, AGAINST = 1, -1
# Together with the features the classifier adds, this bounds the size of a detector's evidence histogram.
MAX_LABELERS = 10


@dataclass(frozen=True)
class Labeler:
    """A labeling function that votes `FOR` or `AGAINST` when the SQL `condition` holds, and abstains otherwise."""

    name: str
    vote: int
    condition: str


@dataclass(frozen=True)
class Detector:
    """Extracts candidates for one `kind` of PII: the leftmost matches of `pattern` that satisfy `plausible`.

    Candidates that satisfy `certain` are reported regardless of the labelers' votes. `worth_trying` is a
    prefilter on `text` that decides whether the pattern runs at all. All three are SQL predicates.
    """

    kind: str
    pattern: str
    labelers: tuple[Labeler, ...]
    worth_trying: str = "has_digit"
    plausible: str = "true"
    certain: str = "false"

    def __post_init__(self):
        if not 1 <= len(self.labelers) <= MAX_LABELERS:
            raise ValueError(
                f"A detector takes 1 to {MAX_LABELERS} labelers, not {len(self.labelers)}."
            )


def _split_entries(entries: str) -> tuple[str, ...]:
    return tuple(entries.split())


@dataclass(frozen=True)
class Gazetteer:
    """Lookup lists for the gazetteer labelers. The defaults are small seed lists for four European languages."""

    given_names: tuple[str, ...] = _split_entries(
        """Alice Ana Andreas Anna Antonio Barbara Camille Carlos Carmen Charles Claire Daniel David Elizabeth Emily
        Emma Francisco Hans Isabel Jacques James Jane Javier Jean Jennifer John José Juan Julia Jürgen Klaus Laura
        Linda Lucía Lukas Manuel Maria María Marie Mary Michael Michel Monika Nathalie Patricia Paul Peter Philippe
        Pierre Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula William Wolfgang"""
    )
    surnames: tuple[str, ...] = _split_entries(
        """Anderson Becker Bernard Brown Davis Dubois Dupont Durand Fernández Fischer Garcia García González Hoffmann
        Johnson Jones Laurent Lefebvre Leroy López Martin Martínez Meyer Miller Moore Moreau Müller Pérez Rodríguez
        Sánchez Schmidt Schneider Schulz Smith Taylor Thompson Wagner Weber Williams Wilson"""
    )
    things: tuple[str, ...] = _split_entries(
        """Airport Avenue Bank Bridge Church City College Company Foundation Hospital Hotel Institute Island Lake
        Library License Museum Park Prize Public River Road Saint San Santa School Station Street University"""
    )
    streets: tuple[str, ...] = _split_entries(
        "Ave Avenue Blvd Boulevard Court Drive Lane Place Rd Road Square Street Way"
    )
    mail_hosts: tuple[str, ...] = _split_entries(
        "aol gmail gmx hotmail icloud orange outlook proton protonmail yahoo yandex"
    )
    shared_mailboxes: tuple[str, ...] = _split_entries(
        "abuse admin contact info no-reply noreply sales support webmaster"
    )
    card_prefixes: tuple[str, ...] = _split_entries(
        "30 34 35 36 37 38 4 51 52 53 54 55 6011 62 65"
    )
    bank_countries: tuple[str, ...] = _split_entries(
        "AT BE CH CZ DE DK ES FI FR GB IE IT LU NL NO PL PT SE"
    )
    key_prefixes: tuple[str, ...] = _split_entries(
        "AIza AKIA ASIA ghp_ gho_ github_pat_ glpat- hf_ sk- sk_live_ xoxb- xoxp-"
    )


TITLES = _split_entries(
    "Dear Doctor Don Dr Frau Herr Madame Miss Mme Monsieur Mr Mrs Ms Prof Professor Señor Señora Sra"
)
# Capitalised sentence-initial words that can precede a name but are not part of it.
NAME_LEAD_IN_WORDS = _split_entries(
    "Ask Bonjour Call Contact From Hallo Hello Hi Hola Meet Thanks The To When With"
)
# Context words indicating that the following number is a serial or reference number rather than PII.
SERIAL_CUES = _split_entries(
    "article build invoice isbn issn order part ref release section serial sku ticket version"
)
PHONE_CUES = _split_entries(
    "call cell fax handy mobile móvil phone portable tel telefon teléfono telephone tél whatsapp"
)

_DIGITS_SQL = "regexp_replace(value, '[^0-9]', '')"
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_CAPITALISED_WORD = r"\p{Lu}\p{Ll}++(?:-\p{Lu}\p{Ll}++)?+"


def regex_labeler(name: str, vote: int, pattern: str) -> Labeler:
    """Build a labeler that votes when the entire value matches `pattern`."""
    return Labeler(f"regex:{name}", vote, _rlike_sql("value", rf"\A(?:{pattern})\z"))


def gazetteer_labeler(
    name: str, vote: int, entries: Sequence[str], template: str = r"\A{}"
) -> Labeler:
    """Build a labeler that votes when the value matches the regex `template`, where `{}` is any of `entries`."""
    return Labeler(
        f"gazetteer:{name}",
        vote,
        _rlike_sql("value", template.replace("{}", build_phrase_regex(entries))),
    )


def left_context_labeler(
    name: str, vote: int, cues: Sequence[str], max_words_between: int = 2
) -> Labeler:
    """Build a labeler that votes when one of `cues` (case-insensitive) appears shortly before the value."""
    gap_pattern = rf"(?:\P{{L}}++\p{{L}}++){{0,{max_words_between}}}\P{{L}}*+\z"
    return Labeler(
        f"context:{name}",
        vote,
        _rlike_sql(
            "before", rf"(?iu)(?<!\p{{L}}){build_phrase_regex(cues)}{gap_pattern}"
        ),
    )


def right_context_labeler(name: str, vote: int, pattern: str) -> Labeler:
    """Build a labeler that votes when the text after the value starts with `pattern`."""
    return Labeler(
        f"context:{name}", vote, _rlike_sql("after", rf"\A(?:{pattern})(?!\p{{L}})")
    )


def standard_detectors(gazetteer: Gazetteer = Gazetteer()) -> tuple[Detector, ...]:
    """Return detectors for email, ip, card, phone, iban, ssn, secret, birth_date, address and name, in that order."""
    return (
        *_build_email_detectors(gazetteer),
        *_build_ip_detectors(),
        _build_card_detector(gazetteer),
        *_build_phone_detectors(),
        *_build_account_detectors(gazetteer),
        *_build_person_detectors(gazetteer),
    )


def _build_email_detectors(gazetteer: Gazetteer) -> tuple[Detector, ...]:
    labelers = (
        regex_labeler("personal mailbox", FOR, r"[A-Za-z]++[._][A-Za-z0-9]++\W.*+"),
        regex_labeler("file name", AGAINST, r".*\.(?:css|gif|jpe?g|js|png|svg|webp)"),
        gazetteer_labeler("mail host", FOR, gazetteer.mail_hosts, r"(?i)[@ \])]{}\b"),
        gazetteer_labeler(
            "shared mailbox", AGAINST, gazetteer.shared_mailboxes, r"(?i)\A{}\b"
        ),
        left_context_labeler(
            "mail cue",
            FOR,
            _split_entries(
                "contact correo courriel email from mail mailto reach write"
            ),
        ),
    )
    local_part = rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++"
    plain_pattern = rf"{local_part}@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    obfuscated_pattern = rf"{local_part} ?[\[(]at[\])] ?[A-Za-z0-9-]++(?:(?:\.| ?[\[(]dot[\])] ?)[A-Za-z0-9-]++)++"
    return (
        Detector(
            "email", plain_pattern, labelers, "contains(text, '@')", certain="true"
        ),
        Detector(
            "email",
            obfuscated_pattern,
            labelers,
            "contains(text, '[at]') OR contains(text, '(at)')",
        ),
    )


def _build_ip_detectors() -> tuple[Detector, ...]:
    octets_in_range = r"forall(split(value, '\\.'), part -> coalesce(try_cast(part AS int) <= 255, false))"
    context_labelers = (
        left_context_labeler(
            "network cue",
            FOR,
            _split_entries("address client from host ip ipv login server visitor"),
        ),
        left_context_labeler("serial cue", AGAINST, SERIAL_CUES),
    )
    ipv4_labelers = (
        Labeler("regex:parts in range", FOR, octets_in_range),
        gazetteer_labeler(
            "private range",
            AGAINST,
            _split_entries("0. 10. 127. 169.254. 192.168. 255."),
        ),
    )
    ipv6_labelers = (
        regex_labeler(
            "global address",
            FOR,
            r"[23]\p{XDigit}{3}(?:(?::\p{XDigit}++){7}|(?=.*::).*+)",
        ),
        gazetteer_labeler(
            "private range", AGAINST, _split_entries("fc fd fe80 ff0"), r"(?i)\A{}"
        ),
    )
    ipv4_pattern = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
    ipv6_pattern = r"(?<![\w:])\p{XDigit}{4}(?:::?+\p{XDigit}{1,4}+){2,7}+(?![\w:])"
    return (
        Detector(
            "ip",
            ipv4_pattern,
            (*ipv4_labelers, *context_labelers),
            plausible=octets_in_range,
            certain="true",
        ),
        Detector(
            "ip",
            ipv6_pattern,
            (*ipv6_labelers, *context_labelers),
            "has_digit AND contains(text, ':')",
        ),
    )


def _build_card_detector(gazetteer: Gazetteer) -> Detector:
    digit = "int(substr(digits, -place, 1))"
    luhn_term = f"IF(place % 2 = 1, {digit}, 2 * {digit} - IF({digit} > 4, 9, 0))"
    luhn_sum = f"aggregate(sequence(1, length(digits)), 0, (total, place) -> total + {luhn_term})"
    luhn_valid = let_binding_sql("digits", _DIGITS_SQL, f"{luhn_sum} % 10 = 0")
    labelers = (
        Labeler("regex:right check digit", FOR, luhn_valid),
        Labeler("regex:wrong check digit", AGAINST, f"NOT {luhn_valid}"),
        regex_labeler(
            "card groups", FOR, r"\d{4}([ -])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{4,5})"
        ),
        regex_labeler("bare number", AGAINST, r"\d++"),
        gazetteer_labeler("issuer", FOR, gazetteer.card_prefixes),
        left_context_labeler(
            "card cue",
            FOR,
            _split_entries(
                "amex card carte credit karte kreditkarte mastercard tarjeta visa"
            ),
        ),
        left_context_labeler("serial cue", AGAINST, SERIAL_CUES),
    )
    plausible = f"length({_DIGITS_SQL}) BETWEEN 13 AND 19"
    certain = f"length({_DIGITS_SQL}) >= 16 AND {luhn_valid}"
    return Detector(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        labelers,
        plausible=plausible,
        certain=certain,
    )


def _build_phone_detectors() -> tuple[Detector, ...]:
    labelers = (
        regex_labeler(
            "phone groups",
            FOR,
            r"(?:\+\d{1,3} )?(?:\(\d{2,5}\) ?\d{3,4}[ .-]?\d{4}|\d{3}([.-])\d{3}\1\d{4})",
        ),
        regex_labeler(
            "date or range",
            AGAINST,
            r"\d{4}-\d\d-\d\d.*|\d\d?[.-]\d\d?[.-]\d{4}|[12]\d{3}[ -][12]\d{3}",
        ),
        gazetteer_labeler(
            "toll-free",
            AGAINST,
            _split_entries("0800 800 833 844 855 866 877 888"),
            r"\A(?:\+?1[ .-])?\(?{}\b",
        ),
        left_context_labeler("phone cue", FOR, PHONE_CUES),
        left_context_labeler("serial cue", AGAINST, SERIAL_CUES),
        right_context_labeler("unit", AGAINST, r" ?(?:%|€|\$|EUR|USD|kg|km)"),
    )
    international_pattern = r"\+[0-9][\x20().0-9-]+[0-9]"
    national_pattern = r"(?<![\w+(.-])\(?[0-9](?:[\x20().-]{0,2}+[0-9])++"
    return (
        Detector(
            "phone",
            international_pattern,
            labelers,
            plausible=f"length({_DIGITS_SQL}) BETWEEN 8 AND 15",
            certain="true",
        ),
        Detector(
            "phone",
            national_pattern,
            labelers,
            plausible=f"length({_DIGITS_SQL}) BETWEEN 7 AND 12",
        ),
    )


def _build_account_detectors(gazetteer: Gazetteer) -> tuple[Detector, ...]:
    char_value = "int(conv(substr(code, place, 1), 36, 10))"
    mod97_step = f"(rest * IF({char_value} > 9, 100, 10) + {char_value}) % 97"
    rotated_iban = "replace(substr(value, 5) || left(value, 4), ' ')"
    checksum_valid = let_binding_sql(
        "code",
        rotated_iban,
        f"aggregate(sequence(1, length(code)), 0, (rest, place) -> {mod97_step}) = 1",
    )
    iban_labelers = (
        Labeler("regex:right check digits", FOR, checksum_valid),
        Labeler("regex:wrong check digits", AGAINST, f"NOT {checksum_valid}"),
        gazetteer_labeler("bank country", FOR, gazetteer.bank_countries),
        left_context_labeler(
            "bank cue", FOR, _split_entries("account compte cuenta iban konto transfer")
        ),
        left_context_labeler("serial cue", AGAINST, SERIAL_CUES),
    )
    ssn_labelers = (
        regex_labeler(
            "issued number", FOR, r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}"
        ),
        gazetteer_labeler("unissued area", AGAINST, _split_entries("000 666 9")),
        left_context_labeler(
            "tax cue", FOR, _split_entries("security ssn tax taxpayer")
        ),
        left_context_labeler("serial cue", AGAINST, SERIAL_CUES),
    )
    secret_labelers = (
        regex_labeler(
            "random letters",
            FOR,
            r"(?=.*[a-z][A-Z])(?=.*[A-Z]\d)(?=.*\d[a-z])[\w+=-]++",
        ),
        regex_labeler(
            "words",
            AGAINST,
            r"(?:[A-Za-z][a-z]*+|\d++)(?:[_-](?:[A-Za-z][a-z]*+|\d++))++",
        ),
        gazetteer_labeler("key prefix", FOR, gazetteer.key_prefixes),
        left_context_labeler(
            "secret cue",
            FOR,
            _split_entries("apikey auth bearer key passwd password secret token"),
            1,
        ),
        left_context_labeler(
            "digest cue",
            AGAINST,
            _split_entries("checksum commit digest etag hash md sha uuid"),
            1,
        ),
        Labeler("context:assigned", FOR, _rlike_sql("before", r"""[=:] ?["']\z""")),
        Labeler("context:in a path", AGAINST, "endswith(before, '/')"),
    )
    return (
        Detector(
            "iban",
            r"(?<!\w)[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}+(?: ?[A-Z0-9]{1,3})?(?!\w)",
            iban_labelers,
        ),
        Detector("ssn", r"(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-])", ssn_labelers),
        Detector(
            "secret",
            r"(?<![\w+-])[\w+-]{20,}+={0,2}",
            secret_labelers,
            plausible=_rlike_sql("value", r"\d\D|\D\d"),
        ),
    )


def _build_person_detectors(gazetteer: Gazetteer) -> tuple[Detector, ...]:
    birth_date_labelers = (
        regex_labeler("before living memory", AGAINST, r".*\b(?:0\d|1[0-8])\d\d\b.*"),
        left_context_labeler(
            "birth cue",
            FOR,
            _split_entries(
                "birth birthday born dob geboren geburtsdatum nacida nacido naissance née"
            ),
        ),
        left_context_labeler(
            "event cue",
            AGAINST,
            _split_entries("accessed posted published retrieved updated"),
        ),
    )
    address_labelers = (
        gazetteer_labeler("street", FOR, gazetteer.streets, r" {}\z"),
        regex_labeler("year", AGAINST, r"(?:19|20)\d\d .*+"),
        left_context_labeler(
            "home cue",
            FOR,
            _split_entries("address deliver live lives living moved resides ship"),
        ),
        right_context_labeler(
            "flat or postcode", FOR, r",? (?:Apt|Flat|Suite|[\p{L} ]++, [A-Z]{2} \d{5})"
        ),
    )
    name_labelers = (
        regex_labeler("repeated word", AGAINST, r"(\S++) \1\b.*+"),
        gazetteer_labeler("given name", FOR, gazetteer.given_names, r"\A{} "),
        gazetteer_labeler("surname", FOR, gazetteer.surnames, r"(?<![^ -]){}\z"),
        gazetteer_labeler("thing", AGAINST, gazetteer.things, r"(?<![^ ]){}(?![^ ])"),
        Labeler(
            "context:title",
            FOR,
            _rlike_sql("before", rf"(?<!\p{{L}}){build_phrase_regex(TITLES)}\.? \z"),
        ),
        left_context_labeler(
            "introduction",
            FOR,
            ("m'appelle", "me llamo", "name is", "name ist", "name:", "signed by"),
            0,
        ),
        left_context_labeler(
            "article or place",
            AGAINST,
            _split_entries("a an at das der die el in la le near the"),
            0,
        ),
        right_context_labeler(
            "speech",
            FOR,
            r",? (?:aged|asked|dijo|replied|sagte|said|says|schrieb|told|wrote)",
        ),
        right_context_labeler("company", AGAINST, r",? (?:AG|Corp|GmbH|Inc|LLC|Ltd)"),
    )
    date_pattern = r"(?<![\w./-])(?:\d{4}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{4}|\d\d?\.? \p{L}{3,10} \d{4})(?!\w)"
    address_pattern = rf"(?<![\w.,-])\d{{1,5}}+[a-z]?(?: {_CAPITALISED_WORD}){{2,4}}+"
    # A name has two or three words; a single word is accepted only after a title.
    name_start = rf"(?=\p{{Lu}})(?<!\p{{L}})(?!{build_phrase_regex((*TITLES, *NAME_LEAD_IN_WORDS))}(?!\p{{L}}))"
    multiword_or_titled = rf"(?:(?={_CAPITALISED_WORD} \p{{Lu}}\p{{Ll}})|(?<=(?:Dr|Mr|Mrs|Ms|Prof)\. |(?:Frau|Herr|Mme|Mr|Mrs) ))"
    return (
        Detector("birth_date", date_pattern, birth_date_labelers),
        Detector("address", address_pattern, address_labelers),
        Detector(
            "name",
            rf"{name_start}{multiword_or_titled}{_CAPITALISED_WORD}(?: {_CAPITALISED_WORD}){{0,2}}+",
            name_labelers,
            worth_trying="true",
        ),
    )


def _rlike_sql(column: str, pattern: str) -> str:
    return f"{column} RLIKE {literal(pattern)}"
