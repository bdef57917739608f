"""Chat formatting by prefix-target expansion: one training example per assistant turn."""

from __future__ import annotations

import re
from dataclasses import astuple, dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tipsight.llm.columns import let, make_struct, text_or_empty
from tipsight.session import get_shuffle_partitions


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as `turn_start`, role, `text_start`, text, `turn_end`.

    Markers inside a role or text are escaped with a backslash after their first character, as is
    anything that already looks like an escaped marker. Escaping is reversible and leaves other
    text unchanged.
    """

    turn_start: str = "<turn>"
    text_start: str = "<text>"
    turn_end: str = "</turn>"

    def __post_init__(self) -> None:
        markers = astuple(self)
        prefix = self.turn_start[:1]
        if any(
            len(marker) < 2 or marker.rfind(prefix) != 0 or "\\" in marker
            for marker in markers
        ):
            raise ValueError(
                "Markers must hold no backslash, and open with one character that occurs nowhere "
                "else in them, so that none can form where a text meets a marker"
            )
        if any(a.startswith(b) for a, b in permutations(markers, 2)):
            raise ValueError("No marker may begin with another")

    def escape(self, text: Column) -> Column:
        prefix, lookahead = self._marker_patterns()
        return F.regexp_replace(text, f"({prefix}){lookahead}", r"$1\\")

    def unescape(self, text: Column) -> Column:
        prefix, lookahead = self._marker_patterns()
        return F.regexp_replace(text, rf"({prefix})\\{lookahead}", "$1")

    def render(self, role: Column, text: Column) -> Column:
        turn_start, text_start, turn_end = map(F.lit, astuple(self))
        return F.concat(
            turn_start, self.escape(role), text_start, self.escape(text), turn_end
        )

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of turns with their original `role` and `text`."""

        def parse_turn(segment: Column) -> Column:
            body = F.substr(segment, F.lit(len(self.turn_start) + 1))
            return let(
                F.split(body, re.escape(self.text_start), 2),
                lambda parts: make_struct(
                    role=self.unescape(parts[0]), text=self.unescape(parts[1])
                ),
            )

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.turn_end)), ""), parse_turn
        )

    def _marker_patterns(self) -> tuple[str, str]:
        suffixes = "|".join(re.escape(marker[1:]) for marker in astuple(self))
        return re.escape(self.turn_start[0]), rf"(?=\\*(?:{suffixes}))"


def expand_examples(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    assistant_role: str = "assistant",
    keep_unanswered: bool = False,
    examples_per_task: int = 64,
) -> DataFrame:
    """Expand rows of `conv_id`, `turn`, `role` and `text` into one example per assistant turn.

    An example's `text` contains the reply and all `n_turns - 1` preceding turns. Only the reply is
    trainable: the zero-based code point range [`loss_start`, `loss_end`). `complete` flags the
    example that contains the whole conversation. With `keep_unanswered`, a conversation that does
    not end in a reply also gets a complete example, with an empty loss span.

    Turns are ordered by `turn` (nulls last), then by role and text. Duplicate rows are kept as
    separate turns, a null role or text is treated as empty, rows with a null `conv_id` form one
    conversation, and other columns are ignored. Empty input produces no examples.

    A conversation must fit in a single column value, since its last example is stored as one.
    Output size is quadratic in conversation length, so long conversations are distributed across
    tasks in chunks of `examples_per_task` examples.
    """

    def build_example_metadata(turn: Column, index: Column) -> Column:
        is_reply = turn["role"] == assistant_role
        return make_struct(
            n_turns=index + 1,
            complete=index + 1 == F.size("turns"),
            is_reply=is_reply,
            loss_chars=F.when(
                is_reply, F.length(template.escape(turn["text"]))
            ).otherwise(0),
        )

    turn_number = F.col("turn")
    turn_struct = make_struct(
        last=turn_number.isNull(),
        turn=turn_number,
        role=text_or_empty("role"),
        text=text_or_empty("text"),
    )
    conversations_df = turns_df.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(turn_struct)).alias("turns")
    )
    rendered_turns = F.transform(
        "turns", lambda turn: template.render(turn["role"], turn["text"])
    )
    example_metadata = F.filter(
        F.transform("turns", build_example_metadata),
        lambda meta: meta["is_reply"] | (meta["complete"] & F.lit(keep_unanswered)),
    )
    rendered_df = conversations_df.withColumns(
        {"pieces": rendered_turns, "endings": example_metadata}
    )

    is_long = F.size("turns") > examples_per_task
    chunks_df = rendered_df.filter(~is_long).drop("turns")
    chunks_df = chunks_df.unionByName(
        _distribute_conversations(rendered_df.filter(is_long), examples_per_task)
    )
    examples_df = chunks_df.select("conv_id", "pieces", F.inline("endings")).withColumn(
        "text", F.concat_ws("", F.slice("pieces", 1, F.col("n_turns")))
    )
    loss_end = (F.length("text") - len(template.turn_end)).cast("long")
    return examples_df.withColumn("loss_end", loss_end).select(
        "conv_id",
        F.col("n_turns").cast("long"),
        "complete",
        "text",
        (F.col("loss_end") - F.col("loss_chars")).alias("loss_start"),
        "loss_end",
    )


def audit_examples(
    examples_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute per-conversation digests from formatted examples, for validation against the source.

    `n_turns` and `turns_sha256` (over role, newline, text, newline per turn) come from parsing the
    complete example, and are null if there is none. `loss_chars` and `loss_sha256` cover the
    unescaped trainable text of all examples in order. `formatted_chars` is the total length of the
    examples.
    """
    text = F.col("text")
    loss_start = F.col("loss_start")
    newline = F.lit("\n")

    def compute_digest(turns: Column) -> Column:
        lines = F.transform(
            turns, lambda t: F.concat(t["role"], newline, t["text"], newline)
        )
        return make_struct(
            count=F.size(turns), sha256=F.sha2(F.concat_ws("", lines), 256)
        )

    trainable_text = text.substr(
        (loss_start + 1).cast("int"), (F.col("loss_end") - loss_start).cast("int")
    )
    parsed_df = examples_df.select(
        "conv_id",
        F.when(F.col("complete"), let(template.parse(text), compute_digest)).alias(
            "turns"
        ),
        make_struct(
            place=F.col("n_turns"), text=template.unescape(trainable_text)
        ).alias("loss"),
        F.length(text).alias("chars"),
    )
    conversations_df = parsed_df.groupBy("conv_id").agg(
        F.max("turns").alias("turns"),
        F.concat_ws("", F.sort_array(F.collect_list("loss"))["text"]).alias("loss"),
        F.sum("chars").alias("formatted_chars"),
        F.count("*").alias("n_examples"),
    )
    return conversations_df.select(
        "conv_id",
        F.col("turns.count").cast("long").alias("n_turns"),
        F.col("turns.sha256").alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )


def _distribute_conversations(
    conversations_df: DataFrame, chunk_size: int
) -> DataFrame:
    """Split conversations into chunks of `chunk_size` examples and repartition the chunks.

    Each chunk keeps only the rendered turns that its examples need.
    """
    non_empty_df = conversations_df.filter(F.size("endings") > 0)
    chunk_starts = F.sequence(F.lit(1), F.size("endings"), F.lit(chunk_size))
    chunks = F.transform(
        chunk_starts, lambda start: F.slice("endings", start, chunk_size)
    )
    chunks_df = non_empty_df.select(
        "conv_id", "pieces", F.explode(chunks).alias("endings")
    )
    max_turns = F.element_at("endings", -1)["n_turns"]
    trimmed_df = chunks_df.withColumn("pieces", F.slice("pieces", 1, max_turns))
    return trimmed_df.repartition(
        get_shuffle_partitions(chunks_df.sparkSession), "conv_id", max_turns
    )
