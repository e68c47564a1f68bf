"""Format conversations for training with a compiled template that marks turn boundaries and loss mask spans."""

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    floor,
    isnull,
    lit,
    octet_length,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from candleworks.llm.templates import ListSlice, Template
from candleworks.operators.skew import lookup_join
from candleworks.operators.timeline import Timeline, position, total

PART_BYTES = 1 << 20

_TURN_OVERHEAD_BYTES = 64
_ROWS_PER_BATCH = 64

_PARTS_SCHEMA = "conv_id bigint, part bigint, text string, loss_spans array<struct<start: bigint, end: bigint>>"
_AUDIT_SCHEMA = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"


class ChatFormat:
    """A chat template and its named control tokens. Renders ``messages``, each with a ``role`` and ``content``.

    The template's ``escape`` filter doubles backslashes and inserts one after the first character of every control
    token, so message content cannot close its turn or open another. :func:`unescape` restores the original text.
    """

    def __init__(self, source: str, control_tokens: Mapping[str, str]):
        if any(len(token) < 2 or "\\" in token for token in control_tokens.values()):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )
        self.control = dict(control_tokens)
        prefix_patterns = (
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in control_tokens.values()
        )
        self._unsafe = re.compile("|".join([r"\\", *prefix_patterns]))
        self.template = Template(source, self.control, {"escape": self.escape})

    def escape(self, text: str) -> str:
        return self._unsafe.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    return re.sub(r"(?s)\\(.)", r"\1", text)


INSTRUCT = ChatFormat(
    """{{ begin }}
    {%- for message in messages -%}
        {%- set content = message.content | escape -%}
        {%- if message.role == 'user' -%}
            {{ user ~ content ~ end_user }}
        {%- elif message.role == 'assistant' -%}
            {% generation %}{{ content }}{% endgeneration %}{{ end }}
        {%- else -%}
            {{ role ~ message.role | escape ~ end_role ~ content ~ end }}
        {%- endif -%}
    {%- endfor %}""",
    {
        "begin": "<s>",
        "end": "</s>",
        "user": "[INST]",
        "end_user": "[/INST]",
        "role": "[ROLE]",
        "end_role": "[/ROLE]",
    },
)

_INSTRUCT_TURN = re.compile(
    r"(?s)(?:<s>)?(?:\[INST\](.*?)\[/INST\]|(?:\[ROLE\](.*?)\[/ROLE\])?(.*?)</s>)"
)


def format_conversations(
    turns_df: DataFrame,
    chat_format: ChatFormat = INSTRUCT,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Render conversations to ``conv_id``, ``part``, the formatted ``text`` and ``loss_spans`` (code point offsets).

    Each conversation produces one row unless it exceeds ``part_bytes``. Larger conversations are split into parts
    that are rendered by separate tasks and concatenate to the full text. Conversations are not split if the template
    accesses ``messages`` outside a single loop over them.

    Turns are ordered by ``turn`` (nulls last), then by role and text. Duplicate rows are kept, a null role or text is
    treated as empty, rows with a null ``conv_id`` form one conversation, and other columns are ignored.
    """
    template = chat_format.template
    is_splittable = chat_format.template.streams("messages")

    def render_part(row: dict) -> dict:
        is_unsplit = not is_splittable or row["length"] is None
        messages = (
            row["messages"]
            if is_unsplit
            else ListSlice(row["messages"], row["first"], row["length"])
        )
        rendered = template.render(messages=messages)
        return {**row, "text": rendered.text, "loss_spans": rendered.generated}

    role, content = (coalesce(name, lit("")) for name in ("role", "text"))
    messages_df = turns_df.select(
        col("conv_id").cast("long"), isnull("turn"), "turn", role, content
    )
    messages_df = messages_df.toDF("conv_id", "unnumbered", "turn", "role", "content")
    turn_bytes = (
        octet_length("content").cast("long")
        + octet_length("role")
        + _TURN_OVERHEAD_BYTES
    )
    numbered_df = (
        Timeline.of(messages_df, ["conv_id"], messages_df.columns[1:])
        .running(number=position(), end=total(turn_bytes))
        .rows
    )
    part_id = (
        floor((col("end") - turn_bytes) / part_bytes)
        if is_splittable
        else lit(0).cast("long")
    )
    sorted_turns = sort_array(
        collect_list(struct("number", struct("role", "content").alias("message")))
    )
    parts_df = numbered_df.groupBy("conv_id", part_id.alias("part")).agg(
        (F.min("number") - 1).alias("first"), sorted_turns["message"].alias("messages")
    )
    # Only split conversations need their total turn count. Wrapping the id in a struct makes the join null-safe.
    join_key = struct("conv_id").alias("key")
    lengths_df = messages_df.groupBy(join_key).agg(
        count("*").alias("length"), F.sum(turn_bytes).alias("bytes")
    )
    joined_df = lookup_join(
        parts_df.select("*", join_key),
        lengths_df.where(col("bytes") > part_bytes),
        ["key"],
        "left",
    )
    return _map_rows(joined_df, lambda rows: map(render_part, rows), _PARTS_SCHEMA)


def parse_instruct_turns(text: str) -> list[tuple[str, str]]:
    """Parse an ``INSTRUCT``-formatted conversation, or one of its parts, into ``(role, text)`` pairs."""
    turns = []
    for user_content, role, content in (
        match.groups() for match in _INSTRUCT_TURN.finditer(text)
    ):
        if user_content is not None:
            turns.append(("user", unescape(user_content)))
        else:
            turns.append(
                ("assistant" if role is None else unescape(role), unescape(content))
            )
    return turns


def audit_conversations(parts_df: DataFrame) -> DataFrame:
    """Compute counts and digests per conversation using only its ``INSTRUCT`` text and loss spans.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_sha256`` hashes the unescaped
    text in the loss spans. Hashing is sequential, so a conversation's parts are streamed in order through one task.
    """

    def audit_partition(rows: Iterable[dict]) -> Iterator[dict]:
        for conv_id, parts in groupby(rows, itemgetter("conv_id")):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            stats = {
                "conv_id": conv_id,
                "n_turns": 0,
                "loss_chars": 0,
                "formatted_chars": 0,
            }
            for part in parts:
                text, turns = part["text"], parse_instruct_turns(part["text"])
                loss_text = "".join(
                    unescape(text[span["start"] : span["end"]])
                    for span in part["loss_spans"]
                )
                turns_hash.update(
                    "".join(f"{role}\n{content}\n" for role, content in turns).encode()
                )
                loss_hash.update(loss_text.encode())
                for metric, values in (
                    ("n_turns", turns),
                    ("loss_chars", loss_text),
                    ("formatted_chars", text),
                ):
                    stats[metric] += len(values)
            yield {
                **stats,
                "turns_sha256": turns_hash.hexdigest(),
                "loss_sha256": loss_hash.hexdigest(),
            }

    return _map_rows(
        parts_df.repartition("conv_id").sortWithinPartitions("conv_id", "part"),
        audit_partition,
        _AUDIT_SCHEMA,
    )


def _map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    """Stream each partition through ``func``, converting only a small batch of rows to Python objects at a time."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_to_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk
            for batch in batches
            for chunk in pa.Table.from_batches([batch]).to_batches(_ROWS_PER_BATCH)
        )
        for results in batched(
            func(row for chunk in chunks for row in chunk.to_pylist()), _ROWS_PER_BATCH
        ):
            yield pa.RecordBatch.from_pylist(list(results), arrow_schema)

    return df.mapInArrow(apply_to_batches, schema)
