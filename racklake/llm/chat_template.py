"""Writing turns as one training text with a loss mask, and reading that text back.

A control string inside a turn could forge another turn. It is disarmed by a backslash after its
first character, and a string that looks disarmed already gets one more, so the escape can always be
undone. All other text, backslashes included, stays as it is. Only built-in functions are used.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from racklake.llm.expressions import let, record, prefix_sums


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is written as ``opening``, role, ``divider``, text and ``closing``.

    ``reserved`` lists further control strings to escape: by default those of common tokenizers.
    Loss is taken on the texts of the ``trained_role``.
    """

    opening: str = "<|im_start|>"
    divider: str = "<|im_sep|>"
    closing: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        controls = self._controls
        inner = set("".join(control[1:] for control in controls))
        starts = {control[:1] for control in controls}
        nested = sum(one.startswith(other) for one in controls for other in controls)
        is_short = min(map(len, controls)) < 2
        if (
            is_short
            or nested > len(controls)
            or starts & inner
            or "\\" in starts | inner
        ):
            raise ValueError(
                "Control strings need two characters and no backslash. None may begin another, "
                "and no first character may occur further inside one."
            )

    @property
    def _controls(self) -> tuple[str, ...]:
        return (self.opening, self.divider, self.closing, *self.reserved)

    def _first_characters(self, backslashes: str) -> str:
        return "|".join(
            rf"{re.escape(control[0])}(?=\\{backslashes}{re.escape(control[1:])})"
            for control in self._controls
        )

    def escaped(self, text: Column) -> Column:
        """The text without any control string."""
        return F.regexp_replace(text, self._first_characters("*+"), r"$0\\")

    def unescaped(self, text: Column) -> Column:
        """The text that was escaped."""
        return F.regexp_replace(text, rf"({self._first_characters('++')})\\", "$1")


def format_chats(
    chats: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Add the ``formatted`` text of the ``turns``, and the ``loss_spans`` in its UTF-8 bytes.

    There is one span, end excluded, for each turn of the trained role, also for an empty one. A
    null role or text is empty. No turns give an empty text, and null turns give null.
    """

    def written(turn: Column) -> Column:
        role, text = (F.coalesce(turn[name], F.lit("")) for name in ("role", "text"))
        head = F.concat(
            F.lit(template.opening), template.escaped(role), F.lit(template.divider)
        )
        is_trained = role == template.trained_role
        return record(head=head, body=template.escaped(text), is_trained=is_trained)

    def span(part: Column, turn_end: Column) -> Column:
        end = turn_end - len(template.closing.encode())
        return F.when(
            part["is_trained"],
            record(start=end - F.octet_length(part["body"]), end=end),
        )

    def assembled(parts: Column) -> Column:
        closing = F.lit(template.closing)
        turns = F.transform(
            parts, lambda part: F.concat(part["head"], part["body"], closing)
        )
        ends = prefix_sums(F.transform(turns, lambda turn: F.octet_length(turn)))
        spans = F.array_compact(F.zip_with(parts, ends, span))
        return record(text=F.array_join(turns, ""), spans=spans)

    both = chats.withColumn("formatted", let(F.transform("turns", written), assembled))
    return both.withColumns(
        {"loss_spans": F.col("formatted.spans"), "formatted": F.col("formatted.text")}
    )


def parse_formatted_chats(
    chats: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Add the ``turns`` in ``formatted``, and as ``loss_text`` all that ``loss_spans`` cover."""

    def turn(content: Column) -> Column:
        role = F.substring_index(content, template.divider, 1)
        text = F.substring_index(content, template.divider, -1)
        role = F.substr(role, F.lit(len(template.opening) + 1))
        return record(role=template.unescaped(role), text=template.unescaped(text))

    def covered(content: Column) -> Column:
        def text(span: Column) -> Column:
            own = F.substr(content, span["start"] + 1, span["end"] - span["start"])
            return template.unescaped(own.cast("string"))

        return F.array_join(F.transform("loss_spans", text), "")

    contents = F.filter(
        F.split("formatted", re.escape(template.closing)), lambda own: own != ""
    )
    loss_text = let(F.col("formatted").cast("binary"), covered)
    return chats.withColumns(
        {"turns": F.transform(contents, turn), "loss_text": loss_text}
    )


def audit_chats(chats: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Per ``conv_id``, counts and digests of what a trainer would read from the formatted text."""
    lines = F.transform(
        "turns", lambda t: F.format_string("%s\n%s\n", t["role"], t["text"])
    )
    return parse_formatted_chats(chats, template).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
