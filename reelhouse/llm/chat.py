"""Convert chat event logs into training text with a loss mask.

A log has one row per event and follows `EVENT_SCHEMA`. `turn` is the message's position in its conversation,
`message_id` distinguishes messages within a turn, and `seq` is the event order. The supported values of `kind`
are:

    message     creates the message with its `role` and initial `text`
    delta       appends streamed `text`
    edit        replaces the text with `text`
    regenerate  clears the text; deltas for the new response follow
    delete      removes the message until it is created again

A turn is rendered as `<|im_start|>role`, a newline, the text, `<|im_end|>` and a newline.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelhouse.llm.frames import materialise_frame
from reelhouse.operators.skew import lookup_join

EVENT_SCHEMA = "conv_id long, seq long, turn long, message_id long, kind string, role string, text string"
FORMATTED_SCHEMA = "conv_id long, part long, n_turns long, text string, loss_spans array<struct<start: long, end: long>>"
_DIGEST_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
_TURN = re.compile(
    f"{re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}", re.DOTALL
)
_ROWS_PER_BATCH = 256

# Takes a group key and the non-key values of each row in the group, and yields output rows.
_GroupHandler = Callable[[tuple, Iterable[tuple]], Iterable[tuple]]


def escape(text: str) -> str:
    """Double existing backslashes and insert one into every `<|` to prevent control token injection."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    """Reverse `escape` and decode the `\\n` sequences used for newlines in role names."""
    return re.sub(r"\\(.)", lambda match: "\n" if match[1] == "n" else match[1], text)


def turns_to_events(turns: DataFrame) -> DataFrame:
    """Convert completed turns (`conv_id`, `turn`, `role`, `text`) into one `message` event each.

    Rows with the same turn number are all kept, including duplicates. The generated IDs only distinguish the rows
    and do not affect the formatted output.
    """
    event_columns = {
        "message_id": F.monotonically_increasing_id(),
        "seq": F.col("turn"),
        "kind": F.lit("message"),
    }
    events = turns.select("conv_id", "turn", "role", "text").withColumns(event_columns)
    return events.to(StructType.fromDDL(EVENT_SCHEMA))


def format_chats(
    events: DataFrame,
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = 256,
) -> DataFrame:
    """Replay each conversation's events and render its final messages as `FORMATTED_SCHEMA` rows.

    `loss_spans` are the zero-based, end-exclusive code point ranges of `text` that contain messages from
    `trained_roles`. To bound task memory, each conversation is split into one row per `part` of `turns_per_part` turn
    numbers. Concatenating the parts in order gives the full text.

    Duplicate events are applied once. Ties on event `seq` or message `turn` are broken by content. Null numbers sort
    last, a null role or text is treated as empty, and rows with a null `conv_id` form one conversation. Unknown event
    kinds are skipped. A message with no `message` event uses the first role found in its events. Parts with no
    remaining messages produce no row. Extra columns are ignored.
    """
    if turns_per_part < 1:
        raise ValueError("a part needs at least one turn")

    def format_part(key: tuple, part_events: Iterable[tuple]) -> Iterator[tuple]:
        if turns := _replay_events(event for event, _ in groupby(part_events)):
            yield *key, len(turns), *_render(turns, trained_roles)

    event_columns = ["seq", "turn", "message_id", "kind", "role", "text"]
    keyed_events = events.selectExpr(
        "bigint(conv_id) AS conv_id",
        f"turn DIV {turns_per_part} AS part",
        *event_columns,
    )
    return _map_groups(
        _repartition_and_sort(keyed_events, "conv_id", "part"),
        2,
        format_part,
        FORMATTED_SCHEMA,
    )


def digest_formatted_chats(formatted: DataFrame) -> DataFrame:
    """Parse the output of `format_chats` and hash each conversation to verify that no content was lost or injected.

    `turns_sha256` covers each turn's role and text, each followed by a newline. `loss_chars` and `loss_sha256` cover
    the unescaped text in the loss spans. Parts are first hashed without a shuffle. Only multi-part conversations are
    then reread, repartitioned by conversation and hashed incrementally, one part at a time.
    """

    def compute_digest(key: tuple, parts: Iterable[tuple]) -> Iterator[tuple]:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for *_, text, spans in parts:
            formatted_chars += len(text)
            for role, body in _TURN.findall(text):
                n_turns += 1
                turns_hash.update(f"{unescape(role)}\n{unescape(body)}\n".encode())
            loss_text = "".join(
                unescape(text[span["start"] : span["end"]]) for span in spans
            )
            loss_chars += len(loss_text)
            loss_hash.update(loss_text.encode())
        yield *key, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars

    # Wrap the ID in a struct to make the join key null-safe.
    parts = formatted.select(
        F.struct("conv_id").alias("key"), "part", "text", "loss_spans"
    )
    key_schema = "key struct<conv_id: long>"
    part_digests = materialise_frame(
        _map_groups(
            parts, 2, compute_digest, f"{key_schema}, part long, {_DIGEST_SCHEMA}"
        ),
        "digests",
    ).drop("part")
    multi_part_keys = materialise_frame(
        part_digests.groupBy("key").count().where("count > 1").select("key"),
        "long-conversations",
    )
    if multi_part_keys.isEmpty():
        return part_digests.select("key.*", "*").drop("key")
    multi_part_df = lookup_join(
        parts,
        multi_part_keys,
        "key",
        "left_semi",
        spread_by="part",
        keys_like=part_digests,
    )
    multi_part_digests = _map_groups(
        _repartition_and_sort(multi_part_df, "key"),
        1,
        compute_digest,
        f"{key_schema}, {_DIGEST_SCHEMA}",
    )
    single_part_digests = lookup_join(
        part_digests, multi_part_keys, "key", "left_anti", spread_by="turns_sha256"
    )
    return (
        single_part_digests.union(multi_part_digests).select("key.*", "*").drop("key")
    )


@dataclass
class _Message:
    role: str | None = None
    pieces: list[str] = field(default_factory=list)
    deleted: bool = False


def _replay_events(events: Iterable[tuple]) -> list[tuple[str, str]]:
    """Apply the events and return the role and final text of each remaining message, in conversation order."""
    messages: dict[tuple, _Message] = {}
    for _, turn, message_id, kind, role, text in events:
        message_key = (turn, message_id)
        if kind == "message":
            messages[message_key] = _Message(role, [text or ""])
        elif kind in ("delta", "edit", "regenerate", "delete"):
            message = messages.setdefault(message_key, _Message())
            message.role = message.role or role
            if kind == "delta":
                message.pieces.append(text or "")
            elif kind == "edit":
                message.pieces = [text or ""]
            elif kind == "regenerate":
                message.pieces = []
            else:
                message.deleted = True
    final_messages = [
        (turn is None, turn, message.role or "", "".join(message.pieces))
        for (turn, _), message in messages.items()
        if not message.deleted
    ]
    return [(role, text) for *_, role, text in sorted(final_messages)]


def _render(
    turns: Iterable[tuple[str, str]], trained_roles: Sequence[str]
) -> tuple[str, list[tuple[int, int]]]:
    rendered_turns, spans, offset = [], [], 0
    for role, text in turns:
        header = TURN_START + escape(role).replace("\n", "\\n") + "\n"
        body = escape(text)
        if role in trained_roles:
            spans.append((offset + len(header), offset + len(header) + len(body)))
        rendered_turns.append(header + body + TURN_END)
        offset += len(rendered_turns[-1])
    return "".join(rendered_turns), spans


def _repartition_and_sort(df: DataFrame, *key_columns: str) -> DataFrame:
    """Repartition by `key_columns`, which must be the leading columns, and sort each partition by all columns."""
    return df.repartition(*key_columns).sortWithinPartitions(
        *map(F.asc_nulls_last, df.columns)
    )


def _map_groups(
    df: DataFrame, n_key_columns: int, handler: _GroupHandler, schema: str
) -> DataFrame:
    """Stream each group of consecutive rows, keyed by the first `n_key_columns` columns, through `handler`."""
    output_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        buffer = []
        for key, group_rows in groupby(rows, lambda row: row[:n_key_columns]):
            buffer += handler(key, (row[n_key_columns:] for row in group_rows))
            if len(buffer) >= _ROWS_PER_BATCH:
                yield pa.RecordBatch.from_struct_array(pa.array(buffer, output_type))
                buffer = []
        yield pa.RecordBatch.from_struct_array(pa.array(buffer, output_type))

    return df.mapInArrow(process_partition, schema)
