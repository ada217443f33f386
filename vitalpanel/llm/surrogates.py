"""Spark expressions that generate keyed surrogate values for PII.

Surrogates are first generated in *normalized* form: lowercase and, for most kinds, without
punctuation. The collision check compares normalized forms. ``apply_original_format`` then applies
the formatting of the original mention.
"""

import string
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    concat_ws,
    conv,
    floor,
    format_string,
    greatest,
    initcap,
    left,
    length,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    regexp_replace,
    repeat,
    reverse,
    sequence,
    sha2,
    size,
    split,
    substr,
    substring,
    substring_index,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from vitalpanel.functions.columns import let
from vitalpanel.llm.pii_patterns import GIVEN_NAMES, NAME_KINDS


class _Script(NamedTuple):
    consonants: str
    vowels: str
    female_name: str
    male_name: str
    female_surname: str
    male_surname: str
    female_surname_pattern: str


# Per script: letters for synthetic words, name suffixes, and a regex matching female surnames.
_SCRIPTS = {
    "Cyrillic": _Script("бвгдзклмнпрст", "аеиоу", "на", "мир", "нова", "нов", "[ая]$"),
    "Greek": _Script(
        "βγδζθκλμνπρτφ", "αεηιοω", "να", "νος", "πούλου", "πουλος", "[^ς]$"
    ),
    "Latin": _Script(
        "bcdfghklmnprstvw", "aeiou", "na", "rio", "ska", "son", "(?:ova|ská|ska)$"
    ),
}
_LETTER_OR_DIGIT = r"[\p{L}0-9]"
_HEX_DIGITS = string.digits + "abcdef"
# Short surrogates of a kind can be exhausted, so later attempts stop preserving the input length.
_FIRST_FREE_ATTEMPT, _FIRST_LONGER_ATTEMPT = 8, 16


class _SeededRandom:
    """Deterministic pseudorandom draws from a seed. Each draw is identified by its own salt."""

    def __init__(self, seed: Column):
        self._seed = seed

    def below(self, bound: Column | int, salt: Column | int) -> Column:
        return pmod(xxhash64(self._seed, lit(salt)), lit(bound)).cast("int")

    def pick(self, choices: Sequence[str], salt: Column | int) -> Column:
        return split(lit(" ".join(choices)), " ")[self.below(len(choices), salt)]


def derive_seed(key: str, *parts: Column) -> Column:
    """Return a keyed hash of ``parts`` that cannot be computed or verified without the key."""
    inner = sha2(
        concat_ws("\n", lit(key), *(part.cast("string") for part in parts)), 256
    )
    return sha2(concat(lit(key), inner), 256)


def normalize_identity(identity: Column, kind: Column) -> Column:
    stripped = lower(regexp_replace(identity, r"[^\p{L}0-9]", ""))
    return when(kind == "ipv4", identity).otherwise(stripped)


def generate_surrogate(
    identity: Column, kind: Column, attempt: Column, seed: Column
) -> Column:
    """Generate a normalized surrogate with the same kind, script, gender and format."""
    rng = _SeededRandom(seed)
    normalized = normalize_identity(identity, kind)
    is_hex = (kind == "ipv6") | (
        (kind == "secret") & normalized.rlike("^[0-9a-f]*[a-f][0-9a-f]*$")
    )
    base_surrogate = (
        when(
            kind == "email",
            _generate_email(normalized, substring_index(identity, ".", -1), rng),
        )
        .when(
            kind == "phone",
            _generate_digits(normalized, rng, {0: "23456789", 3: "23456789"}),
        )
        .when(
            kind == "ssn",
            _generate_digits(
                normalized, rng, {0: "12345", 4: "123456789", 8: "123456789"}
            ),
        )
        .when(kind == "card", _generate_card_number(normalized, rng))
        .when(kind == "iban", _generate_iban(normalized, rng))
        .when(
            kind == "ipv4",
            _generate_ipv4(normalized, rng, attempt >= _FIRST_FREE_ATTEMPT),
        )
        .when(
            is_hex,
            _map_characters(
                normalized, lambda _, position: rng.pick(_HEX_DIGITS, position)
            ),
        )
        .otherwise(_randomize_characters(normalized, rng))
    )
    padding = repeat(
        lit("0"), floor((attempt - _FIRST_LONGER_ATTEMPT) / 4 + 1).cast("int")
    )
    return when(
        kind.isin(*NAME_KINDS), _generate_name(normalized, kind, attempt, rng)
    ).otherwise(
        concat(base_surrogate, _generate_digits(padding, _SeededRandom(reverse(seed))))
    )


def apply_original_format(
    value: Column, kind: Column, identity: Column, surrogate: Column
) -> Column:
    """Apply the original mention's punctuation and capitalization to a normalized surrogate."""
    old_chars = regexp_extract_all(value, lit(_LETTER_OR_DIGIT), 0)
    # Preserve a phone number's country code, i.e. the digits that precede its identity.
    prefix_length = greatest(
        size(old_chars) - length(normalize_identity(identity, kind)), lit(0)
    )
    new_chars = concat(
        F.slice(old_chars, 1, prefix_length), _split_characters(surrogate)
    )
    cased_chars = zip_with(
        old_chars,
        new_chars,
        lambda old, new: when(old != lower(old), upper(new)).otherwise(new),
    )
    separators = split(value, _LETTER_OR_DIGIT)
    formatted = array_join(
        zip_with(separators, cased_chars, lambda sep, char: concat_ws("", sep, char)),
        "",
    )
    return (
        when(kind.isin(*NAME_KINDS), initcap(surrogate))
        .when(kind == "ipv4", surrogate)
        .when(value == upper(value), upper(formatted))
        .otherwise(formatted)
    )


def _split_characters(text: Column) -> Column:
    return regexp_extract_all(text, lit("."), 0)


def _map_characters(
    text: Column, replace: Callable[[Column, Column], Column]
) -> Column:
    return array_join(transform(_split_characters(text), replace), "")


def _dispatch_by_script(text: Column, build_expr: Callable[[str], Column]) -> Column:
    """Apply ``build_expr`` to the text's script, falling back to Latin for unsupported scripts."""
    non_latin_cases = [
        when(text.rlike(rf"\p{{Is{s}}}"), build_expr(s))
        for s in _SCRIPTS
        if s != "Latin"
    ]
    return coalesce(*non_latin_cases, build_expr("Latin"))


def _randomize_characters(text: Column, rng: _SeededRandom) -> Column:
    """Replace each digit with a random digit, and each letter with one from the same script."""

    def replace(character: Column, position: Column) -> Column:
        def pick_letter(script: str) -> Column:
            return rng.pick(
                _SCRIPTS[script].consonants + _SCRIPTS[script].vowels * 2, position
            )

        digit = when(character.between("0", "9"), rng.pick(string.digits, position))
        return digit.otherwise(_dispatch_by_script(character, pick_letter))

    return _map_characters(text, replace)


def _generate_digits(
    text: Column, rng: _SeededRandom, allowed: dict[int, str] | None = None
) -> Column:
    """Generate one random digit per character; ``allowed`` maps positions to permitted digits."""

    def replace(_: Column, position: Column) -> Column:
        restricted_cases = [
            when(position == n, rng.pick(allowed[n], position)) for n in allowed or ()
        ]
        return coalesce(*restricted_cases, rng.pick(string.digits, position))

    return _map_characters(text, replace)


def _generate_email(
    normalized: Column, top_level_domain: Column, rng: _SeededRandom
) -> Column:
    prefix = left(normalized, length(normalized) - length(top_level_domain))
    return concat(_randomize_characters(prefix, rng), top_level_domain)


def _generate_card_number(normalized: Column, rng: _SeededRandom) -> Column:
    """Generate a Luhn-valid card number, keeping the first digit, which identifies the network."""

    def with_check_digit(payload: Column) -> Column:
        weighted_digits = transform(
            _split_characters(reverse(payload)),
            lambda digit, position: digit.cast("int") * (2 - position % 2),
        )
        total = aggregate(
            weighted_digits, lit(0), lambda acc, n: acc + n % 10 + (n > 9).cast("int")
        )
        return concat(payload, pmod(-total, lit(10)).cast("string"))

    payload = concat(
        substring(normalized, 1, 1), _generate_digits(substr(normalized, lit(3)), rng)
    )
    return let(payload, with_check_digit)


def _generate_iban(normalized: Column, rng: _SeededRandom) -> Column:
    """Generate an IBAN with the same country code and valid mod-97 check digits."""
    country = substring(normalized, 1, 2)

    def update_remainder(remainder: Column, character: Column) -> Column:
        digits = concat(remainder.cast("string"), conv(character, 36, 10))
        return digits.cast("int") % 97

    def with_check_digits(account: Column) -> Column:
        remainder = aggregate(
            _split_characters(concat(account, country, lit("00"))),
            lit(0),
            update_remainder,
        )
        return concat(country, format_string("%02d", 98 - remainder), account)

    return let(
        _randomize_characters(substr(normalized, lit(5)), rng), with_check_digits
    )


def _generate_ipv4(
    address: Column, rng: _SeededRandom, allow_any_length: Column
) -> Column:
    def replace(octet: Column, position: Column) -> Column:
        return (
            when(allow_any_length, rng.below(256, position))
            .when(length(octet) == 1, 1 + rng.below(9, position))
            .when(length(octet) == 2, 10 + rng.below(90, position))
            .otherwise(100 + rng.below(155, position))
            .cast("string")
        )

    return array_join(transform(split(address, r"\."), replace), ".")


def _generate_name(
    normalized: Column, kind: Column, attempt: Column, rng: _SeededRandom
) -> Column:
    """Generate a name, using a common given name on early attempts where one applies.

    Otherwise, join random syllables and a suffix. Later attempts use more syllables.
    """

    def build_name(script_name: str) -> Column:
        script = _SCRIPTS[script_name]
        syllables = transform(
            sequence(lit(1), 2 + floor(attempt / 3).cast("int")),
            lambda n: concat(
                rng.pick(script.consonants, n), rng.pick(script.vowels, -n)
            ),
        )
        suffix = (
            when(kind == "female_name", script.female_name)
            .when(kind == "male_name", script.male_name)
            .when(kind == "given_name", "")
            .when(
                normalized.rlike(script.female_surname_pattern), script.female_surname
            )
            .otherwise(script.male_surname)
        )
        common_name_cases = [
            when((kind == gender) & (attempt < 3), lower(rng.pick(names, 0)))
            for gender, names in GIVEN_NAMES[script_name].items()
        ]
        return coalesce(*common_name_cases, concat(array_join(syllables, ""), suffix))

    return _dispatch_by_script(normalized, build_name)
