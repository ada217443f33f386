"""Java regular expressions and Spark column expressions for detecting personal data (PII)."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    coalesce,
    concat,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)


class EntityFormat(NamedTuple):
    """Regex patterns for one entity kind. ``lead`` is a prefix that is matched but not replaced."""

    value: str
    lead: str = ""


# Caseless scripts are also written without spaces, so their letters may be adjacent to an entity.
_CASED_ALNUM = r"\p{Ll}\p{Lu}0-9"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_SECRET_LABEL = r"(?i:token|secret|passw(?:or)?d|(?:api|access|secret|private)[_-]?key)"

# Order matters: the first matching format takes precedence.
ENTITY_FORMATS = {
    "email": EntityFormat(
        rf"[{_CASED_ALNUM}][{_CASED_ALNUM}._%+-]{{0,255}}+@(?:[{_CASED_ALNUM}-]{{1,63}}+\.){{1,8}}"
        r"[\p{Ll}\p{Lu}]{2,24}"
    ),
    "secret": EntityFormat(
        # Match any assigned or quoted value or access key. Other values must not be plain words.
        r"(?:(?<=[=\"']|AKIA)[A-Za-z0-9][\w+/!@#$%^*-]{5,}+"
        r"|(?=[\w+/-]{0,19}\d|\w{20})[\w+/-]{8,}+)"
        r"(?:\.[\w+/-]++){0,4}",
        lead=rf"(?:{_SECRET_LABEL}[\"']? {{0,3}}[:=] {{0,3}}[\"']?|Bearer |gh[opsu]_|sk-"
        r"|AKIA(?=[A-Z0-9]{16}\b))",
    ),
    "iban": EntityFormat(r"[A-Z]{2}\d\d ?[A-Z0-9]{4}(?: ?\d{4}){2,6}(?: ?\d{1,3})?"),
    "card": EntityFormat(
        r"(?<!\d\.)(?:\d{15,16}|[3-6]\d{12,18}|\d{4}[ -]\d{6}[ -]\d{5}"
        r"|(?!(?:(?:19|20)\d\d[ -]){2})\d{4}(?:[ -]\d{4}){3})"
    ),
    "ipv4": EntityFormat(rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)"),
    "ipv6": EntityFormat(
        r"(?=\p{XDigit}{4}:)(?:\p{XDigit}{1,4}+:){1,7}+"
        r"(?:(?::\p{XDigit}{1,4}+){1,6}|(?<=[\p{XDigit}:]{17})\p{XDigit}{1,4})"
    ),
    "ssn": EntityFormat(r"\d{3}-\d\d-\d{4}"),
    "phone": EntityFormat(
        r"(?:(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+\d{8,15}"
        r"|(?<=0)[1-9](?=\d{0,3} )(?: ?\d){8,10}"
        r"|(?<=\+\d{1,3}[ .-])(?:\(\d{1,4}\) ?)?\d(?:[ .-]?\d){6,11})",
        lead=r"(?:\+\d{1,3}[ .-]|0)?",
    ),
}

# Common given names by script and gender. One followed by a capitalized word matches as a person.
GIVEN_NAMES = {
    "Latin": {
        "female_name": """Alice Amelia Anna Barbara Camille Carmen Charlotte Claire Claudia Elena
            Elizabeth Emily Emma Fatima Hannah Isabel Jane Jennifer Jessica Julia Karen Laura Linda
            Lisa Lucía Margaret Maria María Marie Mary Monika Nathalie Olivia Patricia Priya Sabine
            Sarah Sofia Sophie Susan Ursula""".split(),
        "male_name": """Ahmed Andreas Andrew Antonio Bob Carlos Charles Christopher Daniel David
            François George Hans Jacques James Javier Jean John José Joseph Juan Jürgen Klaus Luis
            Manuel Matthew Michael Miguel Mohammed Nicolas Pablo Paul Peter Philippe Pierre Rahul
            Richard Robert Stefan Thomas William Wolfgang""".split(),
    },
    "Cyrillic": {
        "female_name": "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
        "male_name": "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Сергей".split(),
    },
    "Greek": {
        "female_name": "Βασιλική Δήμητρα Ελένη Κατερίνα Μαρία Σοφία".split(),
        "male_name": "Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης".split(),
    },
}

# Titles, keyed by the kind they imply for the given name that follows.
_TITLES = {
    "female_name": "Frau Madame Miss Mlle Mme Mrs Ms Señora Sra Srta Κυρία Госпожа".split(),
    "male_name": "Herr Herrn Monsieur Mr Señor Sir Sr Κύριος Господин".split(),
    "given_name": "Dr Prof".split(),
}

# Words that may be capitalized after a given name in headings but are not surnames.
_STOP_WORDS = (
    "And Das Der Die Et For Has In Is Les Los Of On Que The To Und Was With".split()
)

NAME_KINDS = (*_TITLES, "surname")

_ALL_TITLES = [title for titles in _TITLES.values() for title in titles]
_NAMES_BY_GENDER = {
    kind: [
        name for names_by_kind in GIVEN_NAMES.values() for name in names_by_kind[kind]
    ]
    for kind in ("female_name", "male_name")
}
_START = rf"(?<![{_CASED_ALNUM}])"
_END = rf"(?![{_CASED_ALNUM}])"
_NAME_PATTERN = (
    rf"(?!(?:{'|'.join(_STOP_WORDS)}){_END})"
    r"(?:\p{Lu}['’])?\p{Lu}\p{Ll}{1,30}+(?:-?\p{Lu}\p{Ll}{1,30}+){0,2}"
)
# Only abbreviated titles may take a period; after any other title it ends the sentence.
_TITLE_PATTERN = (
    rf"(?:{'|'.join(_ALL_TITLES)})(?:(?<=Dr|Mr|Mrs|Ms|Prof|Sr|Sra|Srta)\.)?"
)
_GIVEN_NAME_PATTERN = "|".join(
    name for names in _NAMES_BY_GENDER.values() for name in names
)
_PERSON_PATTERN = (
    rf"(?=\p{{Lu}}\p{{Ll}}{{1,12}}+\.? \p{{Lu}}){_START}"
    # Do not treat an immediately repeated word as a name.
    rf"(?!(?:\p{{L}}++ )?(\p{{L}}++) \1{_END})"
    rf"(?:(?:{_TITLE_PATTERN} ){{1,3}}+|(?=(?:{_GIVEN_NAME_PATTERN}) )){_NAME_PATTERN}(?:(?: \p{{Lu}}\.)? {_NAME_PATTERN}){{0,2}}{_END}"
)


def extract_name_parts(text: Column) -> Column:
    """Extract the ``word`` and ``kind`` of each given name and surname detected in a text."""

    def classify_parts(words: Column) -> Column:
        names = F.filter(
            words, lambda word: ~word.isin(_ALL_TITLES) & (length(word) > 1)
        )
        default_kind = coalesce(
            _lookup_gender(names[0], _NAMES_BY_GENDER),
            _lookup_gender(words[0], _TITLES),
        )

        def classify_part(word: Column, index: Column) -> Column:
            positional_kind = when(index == size(names) - 1, "surname").otherwise(
                default_kind
            )
            kind = coalesce(_lookup_gender(word, _NAMES_BY_GENDER), positional_kind)
            return struct(word.alias("word"), kind.alias("kind"))

        return transform(names, classify_part)

    persons = array_distinct(regexp_extract_all(text, lit(_PERSON_PATTERN), 0))
    person_words = transform(persons, lambda person: split(person, r"\.? "))
    return flatten(
        transform(F.filter(person_words, lambda words: size(words) > 1), classify_parts)
    )


def mention_pattern(names: Column) -> Column:
    """Build a per-row regex matching every entity format and any occurrence of the name parts."""
    formats = "|".join(prefix + value for value, prefix in ENTITY_FORMATS.values())
    longest_first = sort_array(array_distinct(names["word"]), asc=False)
    alternatives = concat_ws("|", lit(formats), longest_first)
    return concat(lit(f"{_START}(?:"), alternatives, lit(f"){_END}"))


def classify_mention(mention: Column, names: Column) -> Column:
    """Return a mention's kind, defaulting to secret if it only matches in its original context."""
    by_format = [
        when(mention.rlike(f"^{f.lead}{f.value}$"), kind)
        for kind, f in ENTITY_FORMATS.items()
    ]
    by_name = get(names["kind"], array_position(names["word"], mention).cast("int") - 1)
    return coalesce(*by_format, by_name, lit("secret"))


def extract_prefix(mention: Column, kind: Column) -> Column:
    prefixes = [
        when(kind == name, regexp_extract(mention, f"^({prefix}){value}$", 1))
        for name, (value, prefix) in ENTITY_FORMATS.items()
        if prefix
    ]
    return coalesce(*prefixes, lit(""))


def normalize_entity(value: Column, kind: Column) -> Column:
    """Return the canonical form shared by all mentions of an entity, regardless of punctuation."""
    stripped = regexp_replace(value, r"\W", "")
    return (
        when(kind == "phone", right(stripped, lit(10)))
        .when(kind.isin("card", "iban", "ssn"), lower(stripped))
        .when(kind == "secret", value)
        .otherwise(lower(value))
    )


def _lookup_gender(word: Column, words_by_kind: dict[str, list[str]]) -> Column:
    return coalesce(
        *(when(word.isin(words), kind) for kind, words in words_by_kind.items())
    )
