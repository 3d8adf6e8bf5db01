"""Regex patterns that extract candidate PII spans, and the labeling functions that vote on them.

The patterns never backtrack into a group and never restart inside a run that failed to match, so they use linear time
and constant stack space on any input.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    conv,
    length,
    lit,
    regexp_count,
    regexp_replace,
    replace,
    reverse,
    split,
    transform,
    when,
)

# Common given names in English, French, German and Spanish, and among migrants to those countries.
GIVEN_NAMES = """
    Ahmed Alejandro Alice Ana Andreas Andrew Anna Anne Antonio Barbara Camille Carlos Carmen Catherine Charles Claire
    Daniel David Elena Elizabeth Emily Emma Fatima Francisco François Hans Isabel Jacques James Jane Javier Jean
    Jennifer John Joseph José Juan Julia Jürgen Karen Katharina Klaus Laura Linda Louis Lucía Luis Manuel Margaret Maria
    Marie Mary María Matthew Michael Michel Mohammed Monika Nathalie Nicolas Olivia Patricia Paul Peter Philippe Pierre
    Priya Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula Wei William Wolfgang
""".split()

# Words indicating that a span refers to a place, organisation, role or example rather than a person.
IMPERSONAL_WORDS = """
    abuse admin airport bank church clinic colleagues college committee company corporation customer department example
    foundation friends hospital inc info institute license ltd madam manager members noreply office postmaster sales
    sample school service sir support team test university user webmaster
""".split()

# Preceding words that indicate a non-PII value with the same format.
NON_PII_CUES = "build checksum chapter commit doi invoice isbn md5 order page release section serial sha1 sha256 version"
NON_PERSON_CUES = "a|an|at|in|near|the"

# Titles and greetings, both excluded from the name span. A single word counts as a name if it follows a title.
TITLES = "Dr|Dra|Frau|Herr|Madame|Miss|Mme|Monsieur|Mr|Mrs|Ms|Mx|Prof|Professor|Señor|Señora|Sir|Sr|Sra"
GREETINGS = "Attn|Bonjour|Cher|Chère|Contact|Dear|Estimada|Estimado|Hallo|Hello|Hi|Hola|Liebe|Lieber|Patient"

# Other context cues for names: form fields, sign-offs and authorship verbs.
NAME_CUES = (
    r"(?:(?:my|her|his|their|first|last|full|patient|customer|applicant)\s|(?<![\p{L}_][ _]))names?(?=:| is| was)",
    "(?:attn|author|cc|from|patient|to)(?=:)",
    "(?:regards|sincerely|yours|thanks)(?=,)",
    "(?:approved|authored|examined|posted|prepared|reviewed|signed|submitted|treated|written)(?=:| by)",
)

# Patterns for a name token (e.g. O'Brien, McDonald or Ji-woo) and for the initials and particles between tokens.
NAME_TAIL = (
    r"(?:['’]\p{Lu})?+\p{Ll}++(?:[-'’]?+\p{Lu}\p{Ll}++|-\p{Ll}++|['’]\p{Ll}{2,}+){0,3}+"
)
NAME_SEPARATOR = r" (?:\p{Lu}\.?+ ){0,2}+(?:(?:al|bin|da|de|del|den|der|di|dos|du|el|ibn|la|le|ter|van|von)[ -]){0,2}+"
NAME_PART = rf"{NAME_SEPARATOR}\p{{Lu}}{NAME_TAIL}(?<! (?:{TITLES}))"

STREET_WORDS = (
    "Avenue|Ave|Boulevard|Blvd|Court|Drive|Lane|Place|Road|Rd|Square|Street|St|Way"
)
OCTET = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})"
NEVER_MATCH = "(?!)"

Labeler = Callable[["Kind", Column, Column, Column], Column]


@dataclass(frozen=True)
class Kind:
    """Detection settings for one kind of PII."""

    name: str
    pattern: str
    # Cheap prefilter regex. The full pattern only runs on text that matches it.
    hint: str
    # Strict format check for a match. Returns null if the format is inconclusive.
    valid: Callable[[Column], Column]
    # Regex for matches containing a gazetteer entry. With a closed list, all other matches get a negative vote.
    listed: str
    closed_list: bool
    # Context keywords for this kind, as a regex alternation.
    cues: str
    # Matches of a base kind are reported if and only if they are valid. Other kinds are scored by the classifier.
    base: bool = False
    # The format is ambiguous, so a match without a context cue gets a negative vote.
    needs_cue: bool = False
    # The cues are common words, so they only count immediately before a match that is not flagged as impersonal.
    close_cue: bool = False


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _passes_luhn(match: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (index % 2 + 1)
        return weighted - when(weighted > 9, 9).otherwise(0)

    checksum = aggregate(
        transform(split(reverse(_extract_digits(match)), ""), weight_digit),
        lit(0),
        lambda acc, x: acc + x,
    )
    return when(
        length(_extract_digits(match)).between(16, 19), checksum % 10 == 0
    ).otherwise(False)


def _passes_mod_97(match: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        value = conv(char, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    rotated = regexp_replace(replace(match, lit(" ")), "^(.{4})(.*)", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def _looks_random(match: Column) -> Column:
    transitions = regexp_count(match, lit("[0-9][A-Za-z]|[A-Za-z][0-9]|[a-z][A-Z]"))
    return when(transitions >= 3, True).when(transitions <= 1, False)


KINDS = (
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
        valid=lambda match: lit(True),
        listed=r"(?i)\.(?:com|de|edu|es|eu|fr|gov|io|net|org|uk)$",
        closed_list=True,
        cues="contact|correo|courriel|e-?mail|mail|mailto|write",
        base=True,
    ),
    Kind(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        hint="[0-9]",
        valid=lambda match: match.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$"),
        listed=NEVER_MATCH,
        closed_list=False,
        cues="address|client|host|ip|login|server",
        base=True,
    ),
    Kind(
        "card",
        # Shorter digit sequences cannot be valid, and neither can their substrings.
        r"[0-9](?:[\x20-]?[0-9]){12,}+",
        hint="[0-9]",
        valid=_passes_luhn,
        listed="^(?:2[2-7]|3[4-8]|4|5[1-5]|6[0245])",
        closed_list=True,
        cues="card|carte|credit|debit|karte|mastercard|tarjeta|visa",
        base=True,
    ),
    Kind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        hint="[0-9]",
        valid=lambda match: length(_extract_digits(match)).between(8, 15),
        listed=r"^\+(?:1|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|7|8[1246]|9[0-58])",
        closed_list=False,
        cues="call|fax|mobile|phone|tel|telefon|teléfono|téléphone",
        base=True,
    ),
    Kind(
        "local_phone",
        r"(?:\([0-9]{3}\) ?|[0-9](?<![0-9]{2})[0-9]{2}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        hint="[0-9]",
        valid=lambda match: _extract_digits(match).rlike("^[2-9]..[2-9]"),
        listed=NEVER_MATCH,
        closed_list=False,
        cues="call|fax|mobile|phone|tel|telefon|teléfono|téléphone",
    ),
    Kind(
        "national_id",
        r"[0-9](?<![0-9]{2})[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9])",
        hint="[0-9]",
        valid=lambda match: ~match.rlike("^(?:000|666|9)|-00-|-0000"),
        listed=NEVER_MATCH,
        closed_list=False,
        cues="social security|ssn|taxpayer",
    ),
    Kind(
        "account",
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}+(?: ?[0-9]{1,3})?+",
        hint="[0-9]",
        valid=_passes_mod_97,
        listed="^(?:AT|BE|CH|DE|DK|ES|FI|FR|GB|IE|IT|LU|NL|PL|PT|SE)",
        closed_list=True,
        cues="account|compte|cuenta|iban|konto",
    ),
    Kind(
        "address",
        r"[0-9](?<![0-9]{2})[0-9]{0,4}+(?: \p{Lu}\p{Ll}++){2,4}+",
        hint="[0-9]",
        valid=lambda match: when(match.rlike(f" (?:{STREET_WORDS})$"), True),
        listed=rf" (?:{STREET_WORDS})\b",
        closed_list=True,
        cues="address|deliver|lives?|resides?|ship",
    ),
    Kind(
        "secret",
        r"(?<![\w/+-])(?=[A-Za-z_/+-]*+[0-9])(?=[0-9_/+-]*+[A-Za-z])[\w/+-]{8,}+",
        hint="[0-9]",
        valid=_looks_random,
        listed="^(?:AIza|AKIA|gh[opsu]_|sk[-_]|xox[bp]-)",
        closed_list=False,
        cues="api.?key|bearer|contraseña|passwd|passwor[dt]|pwd|secret|token",
        needs_cue=True,
    ),
    Kind(
        "name",
        rf"\p{{Lu}}(?<!\p{{L}}.)(?:(?={NAME_TAIL}{NAME_PART})|(?<=\b(?:{TITLES})\.? .))"
        rf"{NAME_TAIL}(?<!\b(?:{TITLES}|{GREETINGS}))(?:{NAME_PART}){{0,3}}+",
        hint="",
        valid=lambda match: when(match.rlike(r" (?:Ma?c|O['’])\p{Lu}\p{Ll}++$"), True),
        listed=f"(?:^| )(?:{'|'.join(GIVEN_NAMES)})[ -]",
        closed_list=False,
        cues="|".join([TITLES, GREETINGS, *NAME_CUES]),
        close_cue=True,
    ),
)

BASE_KINDS = tuple(kind.name for kind in KINDS if kind.base)


def _has_word(text: Column, alternatives: str) -> Column:
    return text.rlike(rf"(?iu)(?<!\p{{L}})(?:{alternatives})(?!\p{{L}})")


def _vote(yes: Column | bool = False, no: Column | bool = False) -> Column:
    return when(lit(yes), 1).when(lit(no), -1).otherwise(0)


def _label_strict_format(
    kind: Kind, before: Column, match: Column, after: Column
) -> Column:
    return coalesce(2 * kind.valid(match).cast("int") - 1, lit(0))


def _label_fragment(kind: Kind, before: Column, match: Column, after: Column) -> Column:
    """Vote against matches that are part of a longer token or are repeated-character placeholders."""
    is_fragment = before.rlike(r"[\w@/]\z|[0-9][.-]\z") | after.rlike(
        r"^[\w@]|^[.-][0-9]"
    )
    return _vote(no=is_fragment | match.rlike(r"(.)\1{5}"))


def _label_gazetteer_match(
    kind: Kind, before: Column, match: Column, after: Column
) -> Column:
    return _vote(yes=match.rlike(kind.listed), no=kind.closed_list)


def _label_impersonal(
    kind: Kind, before: Column, match: Column, after: Column
) -> Column:
    return _vote(
        no=_has_word(match, "|".join(IMPERSONAL_WORDS))
        | match.rlike(r"^(?:0|10|127|192\.168|255)\.")
    )


def _label_context_cue(
    kind: Kind, before: Column, match: Column, after: Column
) -> Column:
    if kind.close_cue:
        has_adjacent_cue = before.rlike(
            rf"(?iu)(?<!\p{{L}})(?:{kind.cues})(?: by| is| was)?[.,:]?\s++\z"
        )
        return _vote(
            yes=has_adjacent_cue & (_label_impersonal(kind, before, match, after) == 0),
            no=kind.needs_cue,
        )
    return _vote(yes=_has_word(before, kind.cues), no=kind.needs_cue)


def _label_conflicting_cue(
    kind: Kind, before: Column, match: Column, after: Column
) -> Column:
    cues = (
        rf"(?:{NON_PERSON_CUES})(?= \z)"
        if kind.close_cue
        else NON_PII_CUES.replace(" ", "|")
    )
    return _vote(no=_has_word(before, cues))


# Each labeling function takes a match and its surrounding context, and returns 1 (PII), -1 (not PII) or 0 (abstain).
LABELERS: dict[str, Labeler] = {
    "regex_strict_form": _label_strict_format,
    "regex_fragment": _label_fragment,
    "gazetteer_listed": _label_gazetteer_match,
    "gazetteer_impersonal": _label_impersonal,
    "context_announced": _label_context_cue,
    "context_announced_otherwise": _label_conflicting_cue,
}
