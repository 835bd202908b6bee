"""Column expressions that generate surrogates with the kind, script and format of the original."""

import hmac
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    concat_ws,
    conv,
    format_string,
    left,
    length,
    lit,
    lower,
    map_from_arrays,
    pmod,
    regexp_extract_all,
    regexp_replace,
    repeat,
    reverse,
    sha2,
    split,
    substr,
    substring_index,
    transform,
    translate,
    try_element_at,
    upper,
    when,
    xxhash64,
    zip_with,
)

from skyledger.llm.entities import GIVEN_NAMES, GROUPED_KINDS, GROUPED_SYMBOLS

# After this many collisions, each further attempt adds a character to enlarge the value space.
ATTEMPTS_PER_LENGTH = 6

_DIGITS = "0123456789"
_HEX_LETTERS = "abcdef"

# (consonants, vowels) per script. Scripts without separate vowels use one alphabet for both.
_ALPHABETS = {
    "Latin": ("bcdfghklmnprstvz", "aeiou"),
    "Cyrillic": ("бвгдзклмнпрстфш", "аеиоу"),
    "Greek": ("βγδζθκλμνπρτφχ", "αειο"),
    "Arabic": ("بتجحدرزسشعفقكلمنهوي",) * 2,
    "Hebrew": ("אבגדהוזחטילמנסעפקרשת",) * 2,
    "Devanagari": ("कगचजटडतदनपबमयरलवसह",) * 2,
    "Hangul": ("김이박최정강조윤장임민서준지현수",) * 2,
}


def substitute_given_name(name: Column, key: str) -> Column:
    """Map a name to the next one of the same script and gender in a keyed cyclic permutation.

    The mapping is one-to-one and no name maps to itself, so no collision check is needed.
    """
    names, successors = [], []
    for name_group in GIVEN_NAMES.values():
        cycle = sorted(name_group.split(), key=lambda name: _hmac_sha256(key, name))
        names += cycle
        successors += cycle[1:] + cycle[:1]
    map_arrays = [split(lit(" ".join(words)), " ") for words in (names, successors)]
    return try_element_at(map_from_arrays(*map_arrays), name)


def derive_seed(key: str, *parts: Column) -> Column:
    """Return a keyed hash of ``parts`` that cannot be computed or reversed without the key."""
    return sha2(concat_ws("\n", lit(_hmac_sha256(key, "seed")), *parts), 384)


def generate_surrogate(
    kind: Column, identity: Column, seed: Column, attempt: int
) -> Column:
    """Generate a format-preserving surrogate for ``identity`` from ``seed``.

    An email address keeps its punctuation and top-level domain, a phone number its first digit,
    and a card its first digit and Luhn validity. An IBAN keeps its country code and gets valid
    check digits. A hex secret stays hex, and house numbers never start with 0.
    """
    pad_length = max(0, attempt - ATTEMPTS_PER_LENGTH + 1)
    padded = concat(repeat(left(identity, lit(1)), pad_length), identity)
    digits = concat(
        left(padded, lit(1)),
        _randomise_characters(substr(padded, lit(2)), seed, _digit_alphabet),
    )
    email_prefix = concat(
        lit("a" * pad_length), regexp_replace(identity, r"[^.]*$", "")
    )
    tld = substring_index(identity, ".", -1)
    octets = [
        _seeded_randint(seed, 0, 223) + 1,
        *(_seeded_randint(seed, place, 255) for place in (1, 2, 3)),
    ]
    words = _randomise_characters(padded, seed, _pronounceable_alphabet)
    is_hex = (kind == "ipv6") | (kind == "secret") & identity.rlike("^[0-9A-Fa-f-]+$")
    return (
        when(kind == "ipv4", concat_ws(".", *octets))
        .when(kind == "card", _match_luhn_checksum(identity, digits))
        .when(kind == "iban", _generate_iban(identity, seed))
        .when(kind.isin("phone", "national_id"), digits)
        .when(
            kind == "email",
            concat(
                _randomise_characters(email_prefix, seed, _pronounceable_alphabet), tld
            ),
        )
        .when(is_hex, _randomise_characters(identity, seed, _hex_alphabet))
        .when(kind == "street", regexp_replace(words, "^0", "1"))
        .otherwise(words)
    )


def apply_mention_format(kind: Column, identity: Column, mention: Column) -> Column:
    """Format ``identity`` with the separators and letter case of ``mention``."""
    # Pair each run of separators with the symbol that follows it.
    separators = split(mention, f"[{GROUPED_SYMBOLS}]")
    with_separators = zip_with(
        separators, _split_characters(identity), lambda a, b: concat_ws("", a, b)
    )
    case_matched = zip_with(
        _split_characters(identity), _split_characters(mention), _match_case
    )
    return (
        when(kind.isin(GROUPED_KINDS), array_join(with_separators, ""))
        .when(kind.isin("email", "street", "surname"), array_join(case_matched, ""))
        .when((kind == "ipv6") & mention.rlike("[A-F]"), upper(identity))
        .otherwise(identity)
    )


def _hmac_sha256(key: str, message: str) -> str:
    return hmac.new(key.encode(), message.encode(), "sha256").hexdigest()


def _split_characters(text: Column) -> Column:
    return regexp_extract_all(text, lit("(?s)."), 0)


def _seeded_randint(seed: Column, place: Column | int, limit: Column | int) -> Column:
    return pmod(xxhash64(seed, lit(place)), lit(limit)).cast("int")


def _randomise_characters(
    text: Column, seed: Column, alphabet_fn: Callable[..., Column]
) -> Column:
    """Resample each character from ``alphabet_fn(character, place)``; keep it if that is null."""

    def sample_character(character: Column, place: Column) -> Column:
        alphabet = alphabet_fn(character, place)
        replacement = substr(
            alphabet, _seeded_randint(seed, place, length(alphabet)) + 1, lit(1)
        )
        return coalesce(replacement, character)

    replacements = transform(_split_characters(text), sample_character)
    return array_join(zip_with(replacements, _split_characters(text), _match_case), "")


def _match_case(character: Column, model: Column) -> Column:
    return when(model != lower(model), upper(character)).otherwise(character)


def _digit_alphabet(character: Column, place: Column) -> Column:
    return when(character.rlike(r"\p{N}"), _DIGITS)


def _hex_alphabet(character: Column, place: Column) -> Column:
    return _digit_alphabet(character, place).when(
        character.rlike(r"\p{L}"), _HEX_LETTERS
    )


def _pronounceable_alphabet(character: Column, place: Column) -> Column:
    alphabet = _digit_alphabet(character, place).when(~character.rlike(r"\p{L}"), None)
    letters_by_script = {
        script: when(place % 2 == 0, consonants).otherwise(vowels)
        for script, (consonants, vowels) in _ALPHABETS.items()
    }
    for script, letters in letters_by_script.items():
        alphabet = alphabet.when(character.rlike(rf"\p{{Is{script}}}"), letters)
    return alphabet.otherwise(letters_by_script["Latin"])


def _generate_iban(iban: Column, seed: Column) -> Column:
    """Generate an IBAN with ISO 7064 MOD 97-10 check digits, where A to Z map to 10 to 35."""

    def update_remainder(remainder: Column, symbol: Column) -> Column:
        return concat(remainder.cast("string"), conv(symbol, 36, 10)).cast("int") % 97

    country = left(iban, lit(2))
    account = _randomise_characters(substr(iban, lit(5)), seed, _pronounceable_alphabet)
    remainder = aggregate(
        _split_characters(concat(account, country, lit("00"))), lit(0), update_remainder
    )
    return format_string("%s%02d%s", country, 98 - remainder, account)


def _match_luhn_checksum(original: Column, digits: Column) -> Column:
    payload = regexp_replace(digits, ".$", "")
    return concat(
        payload, pmod(_luhn_sum(original) - _luhn_sum(concat(payload, lit("0"))), 10)
    )


def _luhn_sum(digits: Column) -> Column:
    def weight_digit(digit: Column, place: Column) -> Column:
        doubled = translate(digit, _DIGITS, "0246813579")
        return when(place % 2 == 0, digit).otherwise(doubled).cast("int")

    weighted_digits = transform(_split_characters(reverse(digits)), weight_digit)
    return aggregate(weighted_digits, lit(0), lambda acc, x: acc + x)
