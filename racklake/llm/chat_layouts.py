"""Turning chat records of many layouts into one list of turns, with built-in functions alone.

The nested field paths of a JSON record are hashed into a fingerprint, which selects a layout. A
layout only declares where roles and texts are, so a new kind of dataset needs one more entry.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from hashlib import sha256
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from racklake.llm.expressions import record
from racklake.operators.columns import evaluate_once

# Paths are followed through this many fields and lists.
MAX_DEPTH = 6


def _extract_text(value: Column, path: str) -> Column:
    """The text at a path such as ``content[].text``; the texts in a list are put end to end."""
    head, is_list, rest = path.partition("[].")
    if not is_list:
        return F.try_variant_get(value, f"$.{path}", "string")
    items = F.try_variant_get(value, f"$.{head}", "array<variant>")
    return F.array_join(F.transform(items, lambda item: _extract_text(item, rest)), "")


def _make_turn(role: Column, text: Column) -> Column:
    return record(role=F.coalesce(role, F.lit("")), text=F.coalesce(text, F.lit("")))


@dataclass(frozen=True)
class TurnField:
    """One turn of a fixed role. An ``addition`` follows its text after an empty line.

    An optional field gives no turn if it is absent, null or empty.
    """

    role: str
    path: str
    addition: str | None = None
    is_optional: bool = False

    def paths(self) -> dict[str, bool]:
        """The paths that it reads, and whether each must be there."""
        return {self.path: not self.is_optional} | (
            {self.addition: False} if self.addition else {}
        )

    def turns(self, value: Column) -> Column:
        """Its turns in a parsed record."""
        texts = (_extract_text(value, path) for path in self.paths())
        text = F.concat_ws("\n\n", *(F.when(own != "", own) for own in texts))
        turns = F.array(_make_turn(F.lit(self.role), text))
        return (
            F.filter(turns, lambda turn: turn["text"] != "")
            if self.is_optional
            else turns
        )


@dataclass(frozen=True)
class MessageList:
    """A list of turns, each with a role and the first of the ``texts`` paths that it has."""

    path: str
    role: str
    texts: tuple[str, ...]
    role_names: Mapping[str, str] = field(default_factory=dict)

    def paths(self) -> dict[str, bool]:
        """The paths that it reads, and whether each must be there."""
        return {
            f"{self.path}[].{own}": own == self.role for own in (self.role, *self.texts)
        }

    def turns(self, value: Column) -> Column:
        """Its turns in a parsed record."""

        def turn(message: Column) -> Column:
            role = _extract_text(message, self.role)
            renamed = (
                F.when(role == own, usual) for own, usual in self.role_names.items()
            )
            texts = (_extract_text(message, path) for path in self.texts)
            return _make_turn(F.coalesce(*renamed, role), F.coalesce(*texts))

        return F.transform(
            F.try_variant_get(value, f"$.{self.path}", "array<variant>"), turn
        )


@dataclass(frozen=True)
class Layout:
    """Where the turns of a record are, in order, and paths of other layouts that it may have."""

    name: str
    sources: tuple[TurnField | MessageList, ...]
    ignored: tuple[str, ...] = ()

    def paths(self) -> dict[str, bool]:
        """The paths that its records may have, and whether each must be there."""
        read = chain.from_iterable(source.paths().items() for source in self.sources)
        return dict.fromkeys(self.ignored, False) | dict(read)

    def fingerprints(self) -> Iterator[str]:
        """One fingerprint for each choice of the optional paths."""
        required = [path for path, is_required in self.paths().items() if is_required]
        optional = self.paths().keys() - required
        for count in range(len(optional) + 1):
            for chosen in combinations(optional, count):
                yield sha256(
                    "\n".join(sorted([*required, *chosen])).encode()
                ).hexdigest()


_SYSTEM = TurnField("system", "system", is_optional=True)

LAYOUTS = (
    Layout(
        "messages",
        (_SYSTEM, MessageList("messages", "role", ("content[].text", "content"))),
        ignored=("prompt",),
    ),
    Layout("turns", (MessageList("turns", "role", ("text",)),)),
    Layout(
        "speakers",
        (
            _SYSTEM,
            MessageList(
                "conversations",
                "from",
                ("value",),
                {"human": "user", "gpt": "assistant"},
            ),
        ),
    ),
    Layout(
        "parts",
        (MessageList("contents", "role", ("parts[].text",), {"model": "assistant"}),),
    ),
    Layout(
        "instruction",
        (
            _SYSTEM,
            TurnField("user", "instruction", addition="input"),
            TurnField("assistant", "output"),
        ),
    ),
    Layout(
        "instruction_response",
        (
            TurnField("user", "instruction", addition="context"),
            TurnField("assistant", "response"),
        ),
    ),
    Layout(
        "completion",
        (_SYSTEM, TurnField("user", "prompt"), TurnField("assistant", "completion")),
    ),
    Layout(
        "prompt_response",
        (_SYSTEM, TurnField("user", "prompt"), TurnField("assistant", "response")),
    ),
    Layout(
        "question",
        (_SYSTEM, TurnField("user", "question"), TurnField("assistant", "answer")),
    ),
)


def field_paths(value: Column) -> Column:
    """The sorted distinct paths to the leaves of parsed JSON, such as ``messages[].role``."""

    def children(node: Column) -> Column:
        path = node["path"]
        fields = F.map_entries(
            F.try_variant_get(node["value"], "$", "map<string, variant>")
        )
        items = F.try_variant_get(node["value"], "$", "array<variant>")
        return F.coalesce(
            F.transform(
                fields,
                lambda f: record(
                    path=F.concat_ws(".", path, f["key"]), value=f["value"]
                ),
            ),
            F.transform(
                items,
                lambda i: record(path=F.concat_ws("", path, F.lit("[]")), value=i),
            ),
            F.array(node),
        )

    leaves = F.aggregate(
        F.sequence(F.lit(1), F.lit(MAX_DEPTH)),
        F.array(record(path=F.lit(None).cast("string"), value=value)),
        lambda nodes, _: F.flatten(F.transform(nodes, children)),
    )
    return F.sort_array(F.array_compact(F.array_distinct(leaves["path"])))


def normalise_turns(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Replace the JSON text in ``record`` with its ``paths``, ``layout`` and ``turns``.

    Paths that no layout knows, such as ids and scores, do not count toward the fingerprint. A null
    role or text becomes empty. A record that is null, is no JSON or fits no layout keeps its row,
    with a null layout and null turns; group those rows by ``paths`` to see what is missing.
    """
    owners: dict[str, str] = {}
    for layout in layouts:
        for own in layout.fingerprints():
            if owners.setdefault(own, layout.name) != layout.name:
                raise ValueError(
                    f"The layouts {owners[own]} and {layout.name} fit the same record"
                )
    known = F.lit(sorted({path for layout in layouts for path in layout.paths()}))
    fingerprint = F.sha2(F.array_join(F.array_intersect(known, "paths"), "\n"), 256)
    by_fingerprint = F.map_from_arrays(
        F.lit(list(owners)), F.lit(list(owners.values()))
    )
    value = F.col("record")
    turns = (
        F.when(
            F.col("layout") == own.name,
            F.concat(*(part.turns(value) for part in own.sources)),
        )
        for own in layouts
    )
    parsed = evaluate_once(records, "record", F.try_parse_json("record"))
    return (
        evaluate_once(parsed, "paths", field_paths(value))
        .withColumn("layout", F.try_element_at(by_fingerprint, fingerprint))
        .withColumn("turns", F.coalesce(*turns))
        .drop("record")
    )


def collect_turns(rows: DataFrame) -> DataFrame:
    """Each ``conv_id`` with its ``turns``, from rows that have a ``turn``, ``role`` and ``text``.

    Turns are ordered by number, null last, and on a tie by role and text. Repeated rows all count,
    a null role or text is empty, and rows with a null id form one conversation. As a conversation
    becomes one training text, it must fit one row.
    """
    turn = _make_turn(F.col("role"), F.col("text"))
    ranked = record(is_last=F.isnull("turn"), number=F.col("turn"), turn=turn)
    gathered = rows.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(ranked)).alias("ranked")
    )
    return gathered.select("conv_id", F.col("ranked.turn").alias("turns"))
