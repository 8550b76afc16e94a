"""Rebuilding conversations from event logs and rendering them for training, with built-ins only.

An event has ``conv_id``, a sequence number ``seq``, the ``turn`` that it concerns, a ``kind``, and
perhaps a ``role`` and a ``text``. The kinds are:

- ``message`` opens a turn, and ``edit`` and ``regenerate`` start its text afresh;
- ``delta`` appends a streamed piece of text, as does any other or a null kind;
- ``delete`` withdraws the turn, until it is started afresh.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

_RESET_EVENT_TYPES = ("message", "edit", "regenerate", "delete")
_MAX_INT64 = 2**63 - 1


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is ``opening``, role, ``separator``, text and ``closing``.

    Those marks and the ``reserved`` strings are controls. Inside a role or a text, a control gets a
    backslash after its first character, and one that already has some there gets one more.
    """

    opening: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    closing: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        heads = {control[:1] for control in self._controls} | {"\\"}
        if any(
            len(control) < 2 or heads & set(control[1:]) for control in self._controls
        ):
            raise ValueError(
                "a control must go on after its first character, without any other's"
            )

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.opening, self.separator, self.closing, *self.reserved

    def escape(self, text: Column) -> Column:
        """The text without any control string in it."""
        return F.regexp_replace(text, self._heads(backslashes="*+"), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """The text that ``escape`` was given."""
        return F.regexp_replace(text, rf"({self._heads(backslashes='++')})\\", "$1")

    def parse(self, rendered: Column) -> Column:
        """The turns of a rendered text, as structs of the original ``role`` and ``text``."""
        turn = F.lit(
            rf"(?s)\Q{self.opening}\E(.*?)\Q{self.separator}\E(.*?)\Q{self.closing}\E"
        )
        return F.zip_with(
            F.regexp_extract_all(rendered, turn, 1),
            F.regexp_extract_all(rendered, turn, 2),
            lambda role, text: F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            ),
        )

    def trained_text(self, rendered: Column, loss_spans: Column) -> Column:
        """All original text under the loss mask, with nothing between its spans."""

        def original(span: Column) -> Column:
            return self.unescape(
                rendered.substr(span["start"] + 1, span["end"] - span["start"])
            )

        return F.array_join(F.transform(loss_spans, original), "")

    def _heads(self, backslashes: str) -> str:
        return "|".join(
            rf"\Q{control[0]}\E(?=\\{backslashes}\Q{control[1:]}\E)"
            for control in self._controls
        )


def format_chats(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 256,
) -> DataFrame:
    """The final turns, as rows of ``conv_id``, ``part``, ``n_turns``, ``text`` and ``loss_spans``.

    A part covers ``turns_per_part`` turn numbers, so that no task gathers an endless conversation;
    the parts in order make up its whole text. The spans cover the texts of the trained role, in
    code points of the part from 0, end exclusive.

    Repeated events count once, and events with the same ``seq`` are ordered by kind and text, those
    that start afresh first. Null turns and sequence numbers come last, null ids are one
    conversation, and null roles and texts are empty. Texts are never cut. A conversation without
    remaining turns has no row, nor has an empty log. Other columns are ignored.
    """
    return _render_messages(resolve_final_turns(events, turns_per_part), template)


def resolve_final_turns(events: DataFrame, turns_per_part: int = 256) -> DataFrame:
    """The final ``role`` and ``text`` of each ``turn``, with its ``conv_id`` and ``part``."""
    log = events.select(
        "conv_id",
        F.coalesce("turn", F.lit(_MAX_INT64)).alias("turn"),
        F.coalesce("seq", F.lit(_MAX_INT64)).alias("seq"),
        F.when(F.col("kind").isin(*_RESET_EVENT_TYPES), F.col("kind")).alias("restart"),
        "role",
        F.coalesce("text", F.lit("")).alias("text"),
    )
    log = log.distinct().withColumn("part", F.expr(f"turn div {turns_per_part}"))
    order = ("turn", "seq", F.asc_nulls_last("restart"), "text", "role")
    log = log.withColumn("step", F.row_number().over(_part().orderBy(*order)))
    last_restart = F.max(F.when(F.col("restart").isNotNull(), F.col("step")))
    log = log.withColumn(
        "since", last_restart.over(Window.partitionBy("conv_id", "part", "turn"))
    )
    is_current = F.col("step") >= F.coalesce("since", F.lit(0))
    pieces = F.sort_array(F.collect_list(F.when(is_current, F.struct("step", "text"))))
    role = F.max_by("role", F.when(F.col("role").isNotNull(), F.col("step")))
    folded = log.groupBy("conv_id", "part", "turn").agg(
        F.coalesce(role, F.lit("")).alias("role"),
        F.array_join(pieces["text"], "").alias("text"),
        F.bool_or(is_current & F.col("restart").eqNullSafe("delete")).alias(
            "is_deleted"
        ),
    )
    return folded.where("NOT is_deleted").drop("is_deleted")


def _render_messages(messages: DataFrame, template: ChatTemplate) -> DataFrame:
    role = template.escape(F.col("role"))
    body = template.escape(F.col("text"))
    head = F.concat(F.lit(template.opening), role, F.lit(template.separator))
    marked = messages.withColumns({"head": head, "body": body})
    marked = marked.withColumn(
        "piece", F.concat("head", "body", F.lit(template.closing))
    )
    end = F.sum(F.length("piece")).over(_part().orderBy("turn")) - len(template.closing)
    span = F.struct((F.col("end") - F.length("body")).alias("start"), "end")
    is_trained = F.col("role") == template.trained_role
    pieces = F.sort_array(F.collect_list(F.struct("turn", "piece")))
    return (
        marked.withColumn("end", end.cast("int"))
        .groupBy("conv_id", "part")
        .agg(
            F.count("*").alias("n_turns"),
            F.array_join(pieces["piece"], "").alias("text"),
            F.sort_array(F.collect_list(F.when(is_trained, span))).alias("loss_spans"),
        )
    )


def _part() -> WindowSpec:
    return Window.partitionBy("conv_id", "part")
