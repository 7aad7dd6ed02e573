"""Build chat training examples by prefix-target expansion, using only Spark SQL expressions.

Each assistant turn becomes one example: all earlier turns are its context, and only that reply is
trainable. A turn is formatted as ``<|im_start|>ROLE\\nTEXT<|im_end|>\\n``.

To prevent delimiter injection, a backslash is inserted after each ``<`` that precedes a pipe or a
backslash, and roles are percent-encoded. ``parse_turns`` reverses both losslessly.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.session import get_shuffle_partitions

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
ASSISTANT = "assistant"


def escape(text: Column) -> Column:
    return F.replace(
        F.replace(text, F.lit("<\\"), F.lit("<\\\\")), F.lit("<|"), F.lit("<\\|")
    )


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<\\"), F.lit("<"))


def expand_examples(
    turns_df: DataFrame, keep_unanswered: bool = False, batch_chars: int = 1 << 22
) -> DataFrame:
    """Expand rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one example per assistant turn.

    Returns ``conv_id``, ``example`` (zero-based), ``formatted``, ``loss_start`` and ``loss_end``. The loss
    span is the zero-based, end-exclusive code point range of the escaped reply in ``formatted``. With
    ``keep_unanswered``, a conversation that does not end in a reply gets an extra example containing the
    full conversation and an empty loss span.

    Turns are ordered by ``turn`` (nulls last), then by role and text. Duplicate rows are kept as separate
    turns, a null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation.
    Other columns are ignored, and empty input returns no rows. Text is never truncated, so a conversation
    must fit in a single row, as its last example has to anyway.

    Output size is quadratic in conversation length. If a conversation's examples need more than one batch
    of about ``batch_chars`` characters, the batches are repartitioned across tasks and ``spread`` is true
    for all of them. Other conversations are expanded in the partition where they were aggregated.
    """
    transcripts_df = _format_transcripts(turns_df, keep_unanswered)
    target_count = F.size("targets")
    batch_size = F.greatest(
        F.floor(batch_chars / F.length("transcript")),
        F.ceil(F.sqrt(target_count)),
        F.lit(1),
    )
    sized_df = transcripts_df.withColumn("per_batch", batch_size.cast("int"))
    is_multi_batch = target_count > F.col("per_batch")
    single_batch_df = sized_df.filter(~is_multi_batch).withColumns(
        {"first": F.lit(0), "spread": F.lit(False)}
    )
    multi_batch_df = (
        sized_df.filter(is_multi_batch)
        .withColumn(
            "first", F.explode(F.sequence(F.lit(0), target_count - 1, "per_batch"))
        )
        .withColumn("spread", F.lit(True))
        .repartition(get_shuffle_partitions(turns_df.sparkSession), "conv_id", "first")
    )
    batch_targets = F.posexplode(
        F.slice("targets", F.col("first") + 1, F.col("per_batch"))
    )
    return (
        single_batch_df.unionByName(multi_batch_df)
        .select(
            "conv_id",
            "transcript",
            "first",
            "spread",
            batch_targets.alias("index", "target"),
        )
        .select(
            "conv_id",
            (F.col("first") + F.col("index")).alias("example"),
            F.left("transcript", "target.end").alias("formatted"),
            "target.loss_start",
            "target.loss_end",
            "spread",
        )
    )


def parse_turns(formatted: Column | str) -> Column:
    """Parse formatted text into an array of structs with each turn's original ``role`` and ``text``."""

    def parse_turn(turn: Column) -> Column:
        role = F.substring_index(turn, "\n", 1)
        text = F.substring(
            turn,
            F.length(role) + 2,
            F.length(turn) - F.length(role) - 1 - len(TURN_END),
        )
        return F.struct(F.url_decode(role).alias("role"), unescape(text).alias("text"))

    parts = F.split(formatted, rf"\Q{TURN_START}\E")
    return F.transform(F.filter(parts, lambda part: part != ""), parse_turn)


def trainable_text() -> Column:
    """Return the unescaped text in an example's loss span."""
    start = F.col("loss_start")
    return unescape(F.substring("formatted", start + 1, F.col("loss_end") - start))


def conversation_digests(examples_df: DataFrame) -> DataFrame:
    """Compute per-conversation counts and checksums from the example text, to reconcile against a source.

    ``n_turns`` and ``turns_sha256`` cover the turns of the longest example, each serialized as role,
    newline, text, newline. ``loss_chars`` and ``loss_sha256`` cover all trainable text in order, and
    ``formatted_chars`` is the total length of all ``n_examples`` examples.
    """
    # Aggregate separately: single-batch conversations are still partitioned by conv_id and need no second shuffle.
    return _compute_digests(examples_df.filter(~F.col("spread"))).union(
        _compute_digests(examples_df.filter("spread"))
    )


def _compute_digests(examples_df: DataFrame) -> DataFrame:
    aggregated_df = examples_df.groupBy("conv_id").agg(
        F.max_by("formatted", "example").alias("longest"),
        F.sort_array(
            F.collect_list(F.struct("example", trainable_text().alias("text")))
        ).alias("replies"),
        F.sum(F.length("formatted")).alias("formatted_chars"),
    )
    lines = F.transform(
        parse_turns("longest"),
        lambda turn: F.format_string("%s\n%s\n", turn.role, turn.text),
    )
    return aggregated_df.withColumns(
        {"lines": lines, "loss": F.array_join("replies.text", "")}
    ).select(
        "conv_id",
        F.size("lines").cast("long").alias("n_turns"),
        F.sha2(F.array_join("lines", ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
        F.size("replies").cast("long").alias("n_examples"),
    )


def _format_transcripts(turns_df: DataFrame, keep_unanswered: bool) -> DataFrame:
    """Format each conversation once, and compute the end offset and loss span of each of its examples."""
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    turn_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    escaped_text = escape(F.col("text"))
    rendered = F.concat(
        F.lit(TURN_START),
        F.url_encode("role"),
        F.lit("\n"),
        escaped_text,
        F.lit(TURN_END),
    )
    end_offset = F.sum(F.length(rendered)).over(
        turn_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    is_last = F.lead(F.lit(False), default=True).over(turn_window)
    filled_df = turns_df.select("conv_id", "turn", role, text)
    offsets_df = filled_df.withColumns({"end": end_offset.cast("int"), "last": is_last})

    is_reply = F.col("role") == ASSISTANT
    loss_end = F.col("end") - len(TURN_END)
    loss_start = loss_end - F.when(is_reply, F.length(escaped_text)).otherwise(0)
    target = F.struct("end", loss_start.alias("loss_start"), loss_end.alias("loss_end"))
    is_target = is_reply | (F.col("last") & keep_unanswered)
    sorted_turns = F.sort_array(F.collect_list(F.struct("end", rendered.alias("text"))))
    return offsets_df.groupBy("conv_id").agg(
        F.array_join(sorted_turns["text"], "").alias("transcript"),
        F.sort_array(F.collect_list(F.when(is_target, target))).alias("targets"),
    )
