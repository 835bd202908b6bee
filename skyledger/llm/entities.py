"""Detect personal data (PII) in text with regular expressions and parse each mention.

Person names are detected by a title or known given name followed by a capitalised word. This misses
people who are never introduced that way, but avoids false positives in ordinary prose.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    left,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    substr,
    transform,
    translate,
    when,
)

# Common given names by script and gender. The lists are disjoint.
GIVEN_NAMES = {
    ("Latin", "female"): (
        "Alice Anna Barbara Camille Carmen Claudia Elizabeth Emily Emma Fatima Hannah Isabel Jane "
        "Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Margaret Maria María Marie Mary "
        "Monika Nathalie Olivia Patricia Priya Sabine Sarah Sophie Susan Ursula"
    ),
    ("Latin", "male"): (
        "Ahmed Andreas Andrew Antonio Bob Carlos Charles Daniel David François George Hans Jacques "
        "James Javier John José Joseph Juan Klaus Luis Manuel Matthew Michael Miguel Nicolas "
        "Paul Pedro Peter Philippe Pierre Richard Robert Stefan Thomas William"
    ),
    (
        "Cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Сергей",
    ("Greek", "female"): "Αγγελική Βασιλική Γεωργία Δήμητρα Ελένη Κατερίνα Μαρία Σοφία",
    (
        "Greek",
        "male",
    ): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος",
}

# Titles that precede a name, in English, German, French, Spanish, Russian and Greek.
TITLES = (
    "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Señor Señora Sr Sra "
    "Господин Госпожа Κύριος Κυρία"
)

# Surname particles, as in "de la Cruz", and the articles that may follow them.
PARTICLES = "bin da de del della di dos du van von"
PARTICLE_ARTICLES = "den der la las los"

# Street suffixes in English addresses.
STREET_TYPES = "Avenue Boulevard Lane Road Street Ave Blvd Rd"

# Gendered suffixes of Russian and Greek surnames.
GENDER_ENDINGS = "ский ская ова ева ёва ина ов ев ёв ин ος ός ου ού ης ής ας άς η ή α ά"

# European country codes by IBAN length.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    20: "AT EE LT LU",
    21: "CH HR LV",
    22: "BG DE GB IE",
    24: "CZ ES RO SE SK",
    25: "PT",
    27: "FR GR IT",
    28: "HU PL",
}

# Entity types whose values are compared ignoring separators.
GROUPED_KINDS = ["card", "iban", "national_id", "phone"]
GROUPED_SYMBOLS = "0-9A-Z"


def _build_alternation(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


_TITLE = rf"{_build_alternation(TITLES)}\.?"
_GIVEN = _build_alternation(" ".join(GIVEN_NAMES.values()))
_NAME = r"(?:O'|Ma?c)?\p{Lu}\p{Ll}{1,30}+(?:-\p{Lu}\p{Ll}{1,30}+)?"
_INITIAL = r"\p{Lu}\."
_PARTICLE = (
    f"{_build_alternation(PARTICLES)}(?: {_build_alternation(PARTICLE_ARTICLES)})?"
)
_STREET_TYPE = _build_alternation(STREET_TYPES)
# Exclude Chinese and Japanese characters, as those scripts put no spaces around names or addresses.
_LETTER = r"[\p{L}&&[^\u3040-\u9fff]]"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEX = "[0-9A-Fa-f]{1,4}+"
_NUMBER_START = r"(?<!\d[.,-])"
_NUMBER_END = r"(?![0-9A-Za-z]|[.-]\d)"
_IBAN = "|".join(
    rf"{_build_alternation(countries)}\d\d(?: ?[A-Z\d]){{{length - 4}}}"
    for length, countries in IBAN_COUNTRIES.items()
)
_SECRET_LABEL = r"""(?i:token|secret|password|api_?key)["']? ?[=:] ?["']?|AKIA|gh[pousr]_|sk-|xox[abp]-"""

# Earlier entity types take precedence when several match. No pattern matches a line break.
_PATTERNS = {
    "email": rf"[{_LETTER}\d._%+-]{{1,64}}+@(?:[{_LETTER}\d-]{{1,63}}+\.){{1,8}}{_LETTER}{{2,24}}+",
    "secret": rf"(?:{_SECRET_LABEL})(?=[\w/+-]{{0,63}}\d)[\w/+-]{{16,}}+",
    "ipv6": rf"(?<!:)(?:(?:{_HEX}:){{7}}|(?:{_HEX}:){{2,6}}:(?:{_HEX}:){{0,4}}){_HEX}(?![\w:])",
}
_NUMERIC_PATTERNS = {
    "ipv4": rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?![0-9A-Za-z]|\.\d)",
    "card": (
        rf"{_NUMBER_START}(?:\d{{15,16}}|\d{{4}}(?:[ -]\d{{4}}){{3}}|\d{{4}}[ -]\d{{6}}[ -]\d{{5}})"
        + _NUMBER_END
    ),
    "national_id": rf"{_NUMBER_START}\d{{3}}-\d{{2}}-\d{{4}}{_NUMBER_END}",
    "phone": (
        rf"(?:(?:\+\d{{1,3}}[ .-]?|{_NUMBER_START}(?:1-)?)(?:\(\d{{3}}\) ?|\d{{3}}[.-])"
        r"\d{3}[ .-]\d{4}|\+\d(?:[ .-]?\d){7,14})" + _NUMBER_END
    ),
    "street": rf"{_NUMBER_START}[1-9]\d{{0,4}}(?: {_NAME}){{1,3}}? {_STREET_TYPE}(?!{_LETTER})",
}
_CAPITALISED_PATTERNS = {
    "iban": rf"(?=[A-Z]{{2}}\d)(?:{_IBAN})(?![0-9A-Za-z])",
    "person": (
        rf"(?:(?:{_TITLE} ){{1,3}}|{_GIVEN} )(?:(?:{_GIVEN}|{_INITIAL}) ){{0,3}}"
        rf"(?:{_PARTICLE} )?{_NAME}"
        # Match one additional name, unless it starts another person's mention.
        rf"(?: (?!(?:{_TITLE}|{_GIVEN}) (?:{_PARTICLE} )?\p{{Lu}})"
        rf"(?:(?:{_INITIAL}|{_PARTICLE}) )?{_NAME}(?![\w.%+-]{{0,64}}@))?(?![{_LETTER}@])"
    ),
}
KINDS = _PATTERNS | _NUMERIC_PATTERNS | _CAPITALISED_PATTERNS

# Lookaheads on the first character skip most of the patterns for most words.
MENTION_PATTERN = (
    rf"(?<![0-9A-Za-z])(?:{'|'.join(_PATTERNS.values())}"
    rf"|(?=[\d+(])(?:{'|'.join(_NUMERIC_PATTERNS.values())})"
    rf"|(?=\p{{Lu}})(?<!{_LETTER})(?:{'|'.join(_CAPITALISED_PATTERNS.values())}))"
)

# A standalone word that may refer to a person named in full elsewhere in the same text.
STANDALONE_NAME_PATTERN = rf"(?=\p{{Lu}})(?<!{_LETTER}){_NAME}(?!{_LETTER})"


def mentions(text: Column) -> Column:
    """Extract all PII mentions from the text, in order of appearance."""
    return regexp_extract_all(text, lit(MENTION_PATTERN), 0)


def parse_mention(mention: Column) -> Column:
    """Split a mention losslessly into structs of ``kind``, ``lead``, ``written`` and ``tail``.

    Only ``written`` contains PII. A person mention yields one struct per word: a ``given_name``, a
    ``surname`` (with its gendered suffix in ``tail``) or a ``title`` (which includes particles).
    """
    kind = coalesce(
        *[
            when(mention.rlike(f"^(?:{pattern})$"), kind)
            for kind, pattern in KINDS.items()
        ]
    )
    # The country code is optional in North American phone numbers.
    prefix = (
        when(kind == "secret", regexp_extract(mention, f"^(?:{_SECRET_LABEL})", 0))
        .when(kind == "phone", regexp_extract(mention, r"^(?:\+1|1-)", 0))
        .otherwise("")
    )
    suffix = when(kind == "street", regexp_extract(mention, r" \w+$", 0)).otherwise("")
    value_length = F.length(mention) - F.length(prefix) - F.length(suffix)
    single_part = _part(
        kind, prefix, substr(mention, F.length(prefix) + 1, value_length), suffix
    )
    num_titles = regexp_count(mention, lit(rf"\G{_TITLE} "))
    name_parts = transform(
        split(mention, " "),
        lambda word, index: _parse_name_part(word, index, num_titles),
    )
    return when(kind == "person", name_parts).otherwise(array(single_part))


def identity(kind: Column, value: Column) -> Column:
    """Return an entity's canonical form, stripping separators or lowercasing as its type requires."""
    return (
        when(
            kind.isin(GROUPED_KINDS), regexp_replace(value, f"[^{GROUPED_SYMBOLS}]", "")
        )
        .when(kind.isin("secret", "given_name", "title"), value)
        .otherwise(lower(translate(value, "İΣ", "iσ")))
    )


def _parse_name_part(word: Column, index: Column, num_titles: Column) -> Column:
    kind = (
        when((index < num_titles) | word.rlike(r"^\p{Ll}"), "title")
        .when(word.rlike(f"^{_GIVEN}$"), "given_name")
        .otherwise("surname")
    )
    gender_suffix = regexp_extract(
        word, f"^...*?({_build_alternation(GENDER_ENDINGS)})$", 1
    )
    suffix = when(kind == "surname", gender_suffix).otherwise("")
    prefix = when(index == 0, "").otherwise(" ")
    return _part(kind, prefix, left(word, F.length(word) - F.length(suffix)), suffix)


def _part(kind: Column, prefix: Column, value: Column, suffix: Column) -> Column:
    return struct(
        kind.alias("kind"),
        prefix.alias("lead"),
        value.alias("written"),
        suffix.alias("tail"),
    )
