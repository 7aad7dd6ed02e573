"""Detect PII and credentials in text using regular expressions and checksums in Spark SQL.

The entity types are ``email``, ``phone``, ``ipv4``, ``ipv6``, ``card``, ``iban``, ``ssn``, ``secret`` and
``name``. A person's name is detected as a title or a known given name followed by a capitalised word. Each
word of that name is then matched throughout the same text, including on its own or in uppercase.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common given names, by script and gender.
GIVEN_NAMES = {
    ("Latin", "female"): (
        "Alice",
        "Amélie",
        "Anna",
        "Barbara",
        "Camille",
        "Carmen",
        "Claire",
        "Elena",
        "Elizabeth",
        "Emily",
        "Emma",
        "Fatima",
        "Hannah",
        "Ingrid",
        "Isabel",
        "Jane",
        "Jennifer",
        "Jessica",
        "Julia",
        "Laura",
        "Linda",
        "Lucía",
        "Maria",
        "Marie",
        "María",
        "Mary",
        "Olivia",
        "Priya",
        "Sarah",
        "Sophie",
        "Susan",
        "Ursula",
    ),
    ("Latin", "male"): (
        "Ahmed",
        "Andreas",
        "Antonio",
        "Bob",
        "Carlos",
        "Charles",
        "Daniel",
        "David",
        "François",
        "George",
        "Hans",
        "Henry",
        "Jacques",
        "James",
        "John",
        "José",
        "Joseph",
        "Juan",
        "Jürgen",
        "Klaus",
        "Louis",
        "Lucas",
        "Michael",
        "Miguel",
        "Paul",
        "Peter",
        "Pierre",
        "Rahul",
        "Richard",
        "Robert",
        "Thomas",
        "William",
    ),
    ("Cyrillic", "female"): (
        "Анна",
        "Екатерина",
        "Елена",
        "Ирина",
        "Мария",
        "Наталья",
        "Ольга",
        "Татьяна",
    ),
    ("Cyrillic", "male"): (
        "Александр",
        "Алексей",
        "Андрей",
        "Дмитрий",
        "Иван",
        "Михаил",
        "Пётр",
        "Сергей",
    ),
    ("Greek", "female"): (
        "Αγγελική",
        "Βασιλική",
        "Ελένη",
        "Κατερίνα",
        "Μαρία",
        "Σοφία",
    ),
    ("Greek", "male"): ("Γιάννης", "Γιώργος", "Δημήτρης", "Κώστας", "Νίκος", "Χρήστος"),
}

# Honorifics in English, German, French and Spanish.
TITLES = (
    "Mr",
    "Mrs",
    "Ms",
    "Miss",
    "Dr",
    "Prof",
    "Herr",
    "Frau",
    "Monsieur",
    "Madame",
    "Mme",
    "Sr",
    "Sra",
)

# Labels that precede a credential, and prefixes of well-known access key formats.
SECRET_LABELS = (
    "password",
    "passwd",
    "secret",
    "token",
    "api_key",
    "api-key",
    "apikey",
    "access_key",
)
KEY_PREFIX = "(?:AKIA|ASIA|gh[opsur]_|sk-|xox[abp]-)"

_WORD_START = r"(?<![\p{L}\p{N}])"
_WORD_END = r"(?![\p{L}\p{N}])"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEX = "[0-9A-Fa-f]{1,4}"

# Every group quantifier is bounded, so matching stays linear in the text length.
_ENTITY_PATTERNS = {
    "email": r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,255}+@(?:[\p{L}\p{N}-]{1,63}\.){1,8}\p{L}{2,24}",
    "ipv4": rf"(?=\d)(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.?\d)",
    "ipv6": rf"(?=[23Ff][0-9A-Fa-f]{{3}}:)(?:(?:{_HEX}:){{7}}{_HEX}|(?:{_HEX}:){{1,6}}(?::{_HEX}){{1,6}})",
    "ssn": r"\d{3}-\d{2}-\d{4}(?!\d)",
    "card": r"\d{4}(?:\d{10,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{5})(?!\d)",
    "phone": (
        r"(?=[+(\d])(?:(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)\s?|\d{3}[ .-])\d{3}[.-]\d{4}"
        r"|\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d(?:[ .-]?\d){6,11})(?!\d)"
    ),
    "iban": rf"[A-Z]{{2}}\d{{2}}(?: ?[A-Z0-9]{{4}}){{3,7}}(?: ?[A-Z0-9]{{1,3}})?{_WORD_END}",
}
_SECRET_PATTERN = (
    rf"{KEY_PREFIX}(?=[A-Z0-9]{{16}}|[\w-]{{0,63}}\d)[\w-]{{16,}}+"
    rf"""|(?=[A-Za-z_+/-]{{0,63}}+\d|[a-f]{{16}})(?<=(?i:{"|".join(SECRET_LABELS)})["']? ?[=:] ?["']?)"""
    r"[\w+/-]{8,}+"
)
_STRUCTURED_PATTERN = f"(?:{'|'.join(_ENTITY_PATTERNS.values())}|{_SECRET_PATTERN})"

_NAME_WORD = (
    r"(?:O'|Mc|Mac)?[\p{Lu}&&[\p{IsLatin}\p{IsCyrillic}\p{IsGreek}]]\p{Ll}{1,40}+"
)
_TITLE = f"(?:{'|'.join(TITLES)})"
_GIVEN_NAME = (
    f"(?:{'|'.join(name for names in GIVEN_NAMES.values() for name in names)})"
)
_CAPITALISED_PAIR = rf"\p{{Lu}}\p{{Ll}}{{1,12}}+(?:[ -]|\. (?<={_TITLE}\. ))\p{{Lu}}"
_PERSON_PATTERN = (
    rf"(?={_CAPITALISED_PAIR})(?:(?:{_TITLE}\.? ){{1,3}}+|(?={_GIVEN_NAME}[ -]{_NAME_WORD}))"
    rf"({_NAME_WORD}(?:[ -]{_NAME_WORD}){{0,3}}){_WORD_END}"
)


def may_contain_entity(text: Column) -> Column:
    """Return whether the text contains a candidate entity. Null text returns false.

    The full patterns are tried at every word, so a cheap prefilter runs first.
    """
    has_structured = (text.rlike("[0-9@=:]") | text.rlike("[A-Z]{16}")) & text.rlike(
        _WORD_START + _STRUCTURED_PATTERN
    )
    has_person = text.rlike(_CAPITALISED_PAIR) & text.rlike(
        _WORD_START + _PERSON_PATTERN
    )
    return F.coalesce(has_structured | has_person, F.lit(False))


def extract_name_words(text: Column) -> Column:
    """Return the distinct words of all person names in the text."""
    names = F.regexp_extract_all(text, F.lit(_WORD_START + _PERSON_PATTERN), 1)
    return F.array_distinct(
        F.flatten(F.transform(names, lambda name: F.split(name, "[ -]")))
    )


def mention_pattern(name_words: Column) -> Column:
    """Build a regex that matches all entity mentions in a text, given its ``extract_name_words`` output."""
    variants = F.concat(
        name_words,
        F.transform(name_words, lambda word: F.upper(word)),
        F.array(F.lit("(?!)")),
    )
    prefix = f"{_WORD_START}(?:{_STRUCTURED_PATTERN}|(?:"
    suffix = f"){_WORD_END})"
    return F.concat(F.lit(prefix), F.array_join(variants, "|"), F.lit(suffix))


def classify_mention(mention: Column) -> Column:
    """Return the entity type of a ``mention_pattern`` match, or null if its checksum is invalid."""
    stripped = strip_separators(mention)
    checksum_valid = {
        "card": luhn_sum(stripped) % 10 == 0,
        "iban": iban_remainder(stripped) == 1,
    }
    entity_type = F.when(
        mention.rlike(rf"^{KEY_PREFIX}.{{16}}|^[a-f]{{16}}|\d"), "secret"
    ).otherwise("name")
    for type_name, pattern in reversed(_ENTITY_PATTERNS.items()):
        validated_type = F.when(checksum_valid.get(type_name, F.lit(True)), type_name)
        entity_type = F.when(
            mention.rlike(f"^(?:{pattern})$"), validated_type
        ).otherwise(entity_type)
    return entity_type


def normalize_mention(entity_type: Column, mention: Column) -> Column:
    """Return a mention's canonical form, normalizing case, separators or dialling prefix by entity type."""
    national_number = F.regexp_replace(mention, r"^\+\d{1,3}(?=\D)|\D", "")
    return (
        F.when(entity_type == "phone", F.right(national_number, F.lit(10)))
        .when(entity_type.isin("card", "iban", "ssn"), strip_separators(mention))
        .when(entity_type == "secret", mention)
        .otherwise(F.lower(mention))
    )


def strip_separators(mention: Column) -> Column:
    return F.regexp_replace(mention, "[^A-Z0-9]", "")


def luhn_sum(digits: Column) -> Column:
    """Compute the Luhn sum, which is a multiple of ten for a valid card number."""

    def weight_digit(digit: Column, position: Column) -> Column:
        value = digit.cast("int") * (1 + position % 2)
        return F.when(value > 9, value - 9).otherwise(value)

    weighted_digits = F.transform(F.split(F.reverse(digits), ""), weight_digit)
    return F.aggregate(weighted_digits, F.lit(0), lambda total, value: total + value)


def iban_remainder(iban: Column) -> Column:
    """Compute the mod-97 checksum of an IBAN without spaces. A valid IBAN returns 1."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        return F.concat(remainder, F.conv(character, 36, 10)).cast("int") % 97

    rotated = F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(4)))
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder)
