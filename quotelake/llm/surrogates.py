"""Pseudonymize personal data with realistic surrogates, using only Spark SQL expressions.

Each surrogate is derived from an HMAC of the entity keyed by a secret, so all mentions in the corpus map to
the same value and guesses cannot be verified without the secret. Surrogates preserve the entity's kind,
script and format: card and account numbers have valid check digits, known given names map to another name
of the same gender, and other names keep their gendered suffix.

Candidates are checked against each other and against every real entity, and are regenerated on collision,
so distinct entities stay distinct and no surrogate exposes another person's data.

Key material derived from the secret appears in the query plan, so protect event logs like the secret itself.
"""

import hashlib
import hmac
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.llm import entities
from quotelake.llm.corpus import salted_left_join, recount_characters, store

# Repeated collisions relax the constraints in two steps. After EXACT_DRAWS, names and email local parts grow
# and IPv4 octets may change length. After UNSEEN_DRAWS, another entity's real value is allowed.
EXACT_DRAWS, UNSEEN_DRAWS, MAX_DRAWS = 4, 12, 100

# Each character is replaced from the first character class it matches. Vowels and consonants are separate
# classes so that words stay pronounceable.
_ALPHABETS = (
    (r"\d", "0123456789"),
    ("[aeiouà-æè-ïò-öø-ü]", "aeiou"),
    (r"\p{IsLatin}", "bcdfghjklmnprstvwz"),
    ("[аеёиоуыэюя]", "аеиоу"),
    (r"\p{IsCyrillic}", "бвгдзклмнпрстфх"),
    ("[αάεέηήιίοόυύωώ]", "αεηιο"),
    (r"\p{IsGreek}", "βγδζθκλμνπρτφχ"),
    *(
        (rf"\p{{Is{script}}}", "".join(map(chr, range(first, first + count))))
        for script, first, count in (
            ("Hebrew", 0x05D0, 27),
            ("Arabic", 0x0627, 20),
            ("Devanagari", 0x0915, 20),
            ("Hiragana", 0x304B, 56),
            ("Katakana", 0x30AB, 56),
            ("Han", 0x4E00, 512),
            ("Hangul", 0xAC00, 512),
        )
    ),
    (r"[\p{L}\p{N}]", "abcdefghijklmnopqrstuvwxyz"),
)

# Gendered name suffixes in Latin, Cyrillic and Greek scripts.
_GENDERED_ENDING = (
    "(?<=..)(?:ova|ov|ska|ski|[aeo]|[ое]ва?|ина?|ский|ская|[ая]|ος|ου|[ηα]ς?)$"
)


def replace_personal_data(documents: DataFrame, secret: str) -> DataFrame:
    """Replace the entities in each row's ``text`` with surrogates and count them in ``n_replaced``.

    The result depends only on ``secret`` and the set of entities in the corpus. Texts without entities,
    including null and empty texts, pass through unchanged and are never shuffled. Ids are not used, so
    they may be null or duplicated, and duplicate rows get the same output. An existing ``n_replaced``
    column is overwritten, ``n_chars`` is updated and all other columns are preserved. Texts are scanned in
    full regardless of length, and empty input gives empty output.
    """
    may_have_pii = entities.may_contain_entity(F.col("text"))
    flagged_df = documents.filter(may_have_pii).select(
        F.monotonically_increasing_id().alias("number"),
        F.struct("*").alias("row"),
        entities.extract_name_words(F.col("text")).alias("people"),
    )
    flagged_df = store(flagged_df, "suspects")
    pattern = entities.mention_pattern(F.col("people"))

    kind, mention = F.col("kind"), F.col("mention")
    matches = F.regexp_extract_all("row.text", pattern, 0)
    mentions_df = (
        flagged_df.select("number", F.posexplode(matches).alias("at", "mention"))
        .withColumn("kind", entities.classify_mention(mention))
        .withColumn("value", entities.normalize_mention(kind, mention))
    )
    mentions_df = store(mentions_df, "mentions")
    mapping_df = choose_surrogates(
        mentions_df.filter(kind.isNotNull()).select("kind", "value").distinct(), secret
    )
    replacement = F.coalesce(
        _match_mention_format(kind, mention, F.col("surrogate")), mention
    )
    replacements_df = (
        salted_left_join(mentions_df, mapping_df, ["value", "kind"], "number")
        .groupBy("number")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("at", replacement.alias("text")))
            ).alias("new"),
            F.count("surrogate").alias("n_replaced"),
        )
    )

    parts = F.zip_with(
        F.split("row.text", pattern),
        "new.text",
        lambda prefix, new: F.concat_ws("", prefix, new),
    )
    updated_row = (
        F.col("row")
        .withField("text", F.coalesce(F.array_join(parts, ""), "row.text"))
        .withField("n_replaced", F.coalesce("n_replaced", F.lit(0)))
    )
    updated_df = (
        flagged_df.join(replacements_df, "number", "left")
        .select(updated_row.alias("row"))
        .select("row.*")
    )
    unchanged_df = documents.filter(~may_have_pii).withColumn(
        "n_replaced", F.lit(0).cast("long")
    )
    return unchanged_df.union(recount_characters(updated_df, F.col("n_replaced") > 0))


def choose_surrogates(entities_df: DataFrame, secret: str) -> DataFrame:
    """Assign a unique ``surrogate`` to each row, given distinct pairs of ``kind`` and canonical ``value``.

    On collision, the entity with the lowest value keeps the surrogate. Known given names are permuted among
    themselves, so they may map to each other's real values, and they take priority over all other candidates.
    """
    originals_df = pending_df = store(entities_df, "entities")
    assigned_dfs = []
    for attempt in range(MAX_DRAWS):
        mapped_name = F.when(
            F.col("kind") == "name",
            F.try_element_at(_given_name_mapping(secret), F.col("value")),
        )
        candidates_df = pending_df.withColumn(
            "draw", _hmac(secret, "kind", _entity_key(), F.lit(attempt))
        ).select(
            "kind",
            "value",
            F.coalesce(mapped_name, _generate_surrogate(secret, attempt)).alias(
                "surrogate"
            ),
            F.when(mapped_name.isNull(), 1).otherwise(-1).alias("priority"),
        )
        excluded_df = (
            originals_df
            if attempt < UNSEEN_DRAWS
            else candidates_df.filter(F.col("surrogate") == F.col("value"))
        )
        blocklist_df = excluded_df.select(
            "kind", "value", F.col("value").alias("surrogate")
        )
        reserved_df = reduce(DataFrame.union, assigned_dfs, blocklist_df)
        rank = F.row_number().over(
            Window.partitionBy("kind", "surrogate").orderBy("priority", "value")
        )
        ranked_df = candidates_df.union(
            reserved_df.withColumn("priority", F.lit(0))
        ).withColumn("won", rank == 1)
        results_df = store(ranked_df.filter(F.col("priority") != 0), "draws")
        assigned_dfs.append(
            results_df.filter("won").select("kind", "value", "surrogate")
        )
        pending_df = results_df.filter(~F.col("won")).select("kind", "value")
        if pending_df.isEmpty():
            return reduce(DataFrame.union, assigned_dfs)
    raise RuntimeError(
        f"The corpus leaves too few unused values of the kind {pending_df.first().kind}."
    )


def _hmac(secret: str, *parts: Column | str) -> Column:
    """Compute the HMAC-SHA256 of ``parts``, keyed by the SHA-512 digest of the secret."""
    key = hashlib.sha512(secret.encode()).digest()
    inner_key, outer_key = (
        F.lit(bytes(byte ^ pad for byte in key)) for pad in (0x36, 0x5C)
    )
    message = F.concat_ws("\n", *parts).cast("binary")
    return F.sha2(
        F.concat(outer_key, F.unhex(F.sha2(F.concat(inner_key, message), 256))), 256
    )


def _given_name_mapping(secret: str) -> Column:
    """Map each known given name to the next of the same script and gender, in a cycle ordered by the secret."""
    key, pairs = secret.encode(), []
    for names in entities.GIVEN_NAMES.values():
        shuffled = sorted(
            map(str.lower, names),
            key=lambda name: hmac.digest(key, name.encode(), "sha256"),
        )
        pairs += [
            f"{name}:{next_name}"
            for name, next_name in zip(shuffled, shuffled[1:] + shuffled[:1])
        ]
    return F.str_to_map(F.lit(",".join(pairs)))


def _entity_key() -> Column:
    """Return the entity's HMAC input. Gendered forms of a surname share it, preserving family relationships."""
    stem = F.regexp_replace("value", _GENDERED_ENDING, "")
    return F.when(F.col("kind") == "name", stem).otherwise(F.col("value"))


def _generate_surrogate(secret: str, attempt: int) -> Column:
    value = F.col("value")
    pad_len = max(attempt - EXACT_DRAWS + 1, 0)
    padding = F.lit(("an" * pad_len)[:pad_len])
    stem = F.regexp_replace(value, _GENDERED_ENDING, "")
    host = F.regexp_extract(value, r"@(.*)\.", 1)
    key_prefix = F.regexp_extract(value, f"^{entities.KEY_PREFIX}", 0)
    hex_digits = F.when(value == F.lower(value), "0123456789abcdef").otherwise(
        "0123456789ABCDEF"
    )
    card = F.concat(
        F.left(value, F.lit(1)),
        _substitute_characters(F.substring(value, 2, F.length(value) - 2)),
    )
    country = F.left(value, F.lit(2))
    account = _substitute_characters(F.substr(value, F.lit(5)))
    iban_check = 98 - entities.iban_remainder(F.concat(country, F.lit("00"), account))
    exprs_by_kind = {
        "name": F.concat(
            _substitute_characters(F.concat(stem, padding)),
            F.substr(value, F.length(stem) + 1),
        ),
        "email": F.concat(
            _substitute_characters(F.concat(F.substring_index(value, "@", 1), padding)),
            F.lit("@"),
            _substitute_characters(host, draw=_hmac(secret, F.lit("host"), host)),
            F.regexp_extract(value, r"\.[^.]*$", 0),
        ),
        "phone": F.concat(
            _pick_character(F.lit("23456789"), -1),
            _substitute_characters(F.substr(value, F.lit(2))),
        ),
        "ssn": F.concat(
            _pick_character(F.lit("1234578"), -1),
            _substitute_characters(F.substr(value, F.lit(2))),
        ),
        "card": F.concat(
            card, F.pmod(-entities.luhn_sum(F.concat(card, F.lit("0"))), 10)
        ),
        "iban": F.concat(country, F.format_string("%02d", iban_check), account),
        "ipv4": F.array_join(
            F.transform(
                F.split(value, r"\."),
                lambda octet, i: _surrogate_octet(octet, i, pad_len),
            ),
            ".",
        ),
        "ipv6": F.concat(
            F.left(value, F.lit(4)),
            _substitute_hex_digits(F.substr(value, F.lit(5)), hex_digits),
        ),
        "secret": F.when(
            value.rlike(r"^\p{XDigit}+$"), _substitute_hex_digits(value, hex_digits)
        ).otherwise(
            F.concat(
                key_prefix,
                _substitute_characters(F.substr(value, F.length(key_prefix) + 1)),
            )
        ),
    }
    return F.coalesce(
        *(F.when(F.col("kind") == kind, expr) for kind, expr in exprs_by_kind.items())
    )


def _pseudorandom_int(
    limit: Column, position: Column | int, draw: Column | str = "draw"
) -> Column:
    """Return a deterministic integer in ``[0, limit)`` for one surrogate position, seeded by ``draw``."""
    return F.pmod(F.xxhash64(F.lit(position), draw), limit)


def _pick_character(
    alphabet: Column, position: Column | int, draw: Column | str = "draw"
) -> Column:
    return F.substring(
        alphabet, _pseudorandom_int(F.length(alphabet), position, draw) + 1, 1
    )


def _substitute_characters(text: Column, draw: Column | str = "draw") -> Column:
    """Replace each letter and digit with one of the same character class and case."""

    def substitute(character: Column, position: Column) -> Column:
        alphabet = F.coalesce(
            *(
                F.when(F.lower(character).rlike(regex), chars)
                for regex, chars in _ALPHABETS
            )
        )
        return _match_case(
            character, F.coalesce(_pick_character(alphabet, position, draw), character)
        )

    return F.array_join(F.transform(F.split(text, ""), substitute), "")


def _substitute_hex_digits(text: Column, digits: Column) -> Column:
    def substitute(character: Column, position: Column) -> Column:
        return F.when(character == ":", character).otherwise(
            _pick_character(digits, position)
        )

    return F.array_join(F.transform(F.split(text, ""), substitute), "")


def _surrogate_octet(octet: Column, position: Column, allow_any_length: int) -> Column:
    low, high = F.lit(1), F.lit(255)
    if not allow_any_length:
        low = 10 ** (F.length(octet) - 1)
        high = F.least(10 ** F.length(octet), high)
    return (
        (low + _pseudorandom_int((high - low).cast("long"), position))
        .cast("int")
        .cast("string")
    )


def _match_case(model: Column, character: Column) -> Column:
    return F.when(model != F.lower(model), F.upper(character)).otherwise(character)


def _match_mention_format(kind: Column, mention: Column, surrogate: Column) -> Column:
    """Format a canonical surrogate with the mention's separators, dialling prefix and case."""
    # Replace the mention's digits and letters with the surrogate's, aligned from the right.
    segments = F.reverse(F.regexp_extract_all(mention, F.lit("[^A-Z0-9]*[A-Z0-9]"), 0))
    substituted = F.zip_with(
        segments,
        F.split(F.reverse(surrogate), ""),
        lambda segment, char: F.coalesce(
            F.concat(F.left(segment, F.length(segment) - 1), char), segment
        ),
    )
    case_matched = F.zip_with(F.split(mention, ""), F.split(surrogate, ""), _match_case)
    return (
        F.when(
            kind.isin("phone", "ssn", "card", "iban"),
            F.array_join(F.reverse(substituted), ""),
        )
        .when(kind == "secret", surrogate)
        .when(
            (mention == F.upper(mention)) & (mention != F.lower(mention)),
            F.upper(surrogate),
        )
        .otherwise(F.array_join(case_matched, ""))
    )
