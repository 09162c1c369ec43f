"""Format conversations as training text with a loss mask, using a compiled chat template."""

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import groupby, starmap
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
)
from pyspark.sql.pandas.types import from_arrow_schema

from adweave.functions.numbers import integer_divide
from adweave.llm.batches import rows_to_batches, limit_batch_bytes, batches_to_rows
from adweave.llm.documents import sanitized_text
from adweave.llm.template_compiler import (
    RenderBuffer,
    fold,
    make_loop_state,
    compile_block,
)
from adweave.llm.template_syntax import Constant, Loop, Name, TemplateError, parse
from adweave.operators.joins import broadcast_if_small, join_null_safe
from adweave.operators.ranking import running_total
from adweave.runtime import scratch_table

SEGMENT_TURNS = 256

TAGGED_SOURCE = r"""
{%- for message in messages -%}
    <turn>{{ message.role }}<says>
    {%- if message.role in trained_roles -%}
        {% generation %}{{ message.content }}{% endgeneration %}
    {%- else -%}
        {{ message.content }}
    {%- endif -%}
    </turn>{{ '\n' }}
{%- endfor -%}
{%- if add_generation_prompt -%}
    <turn>{{ trained_roles[0] }}<says>
{%- endif -%}
"""
TAGGED_CONTROLS = ("<turn>", "<says>", "</turn>")

_TAGGED_TURN = re.compile(r"<turn>(.*?)<says>(.*?)</turn>\n", re.DOTALL)
_SEGMENT = pa.schema(
    {
        "conv_id": pa.int64(),
        "segment": pa.int64(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "is_last": pa.bool_(),
    }
)
_DIGEST = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
_DIGEST_OR_SEGMENT = pa.unify_schemas([_DIGEST, _SEGMENT])


def unescape(text: str) -> str:
    """Reverse the escaping applied by ``ChatTemplate.escape``."""
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


class ChatTemplate:
    """A compiled chat template with its turn delimiters (``controls``) and ``constants``.

    The template must contain exactly one top-level loop over ``messages`` and must not reference
    them elsewhere, so that any range of turns can be rendered independently. Each message has a
    ``role`` and ``content``, both escaped before they reach the template.
    """

    def __init__(
        self,
        source: str,
        controls: Sequence[str],
        constants: Mapping[str, object] | None = None,
    ):
        if any(len(control) < 2 or "\\" in control for control in controls):
            raise TemplateError(
                "A control string needs two characters and no backslash."
            )
        second_char_patterns = [
            f"(?<={re.escape(c[0])})(?={re.escape(c[1:])})." for c in controls
        ]
        self._specials = ("\\", *controls)
        self._to_escape = re.compile(
            "|".join([r"\\", *second_char_patterns]), re.DOTALL
        )

        tree = parse(source)
        is_message_loop = [
            isinstance(node, Loop) and node.items == Name("messages") for node in tree
        ]
        if sum(is_message_loop) != 1:
            raise TemplateError(
                "A chat template needs one top-level loop over messages."
            )
        loop_index = is_message_loop.index(True)
        bindings = {name: Constant(value) for name, value in (constants or {}).items()}
        self._constants = dict(constants or {})
        self._message = tree[loop_index].name
        self._opening = compile_block(fold(tree[:loop_index], bindings))
        loop_bindings = {name: Name(name) for name in (self._message, "loop")}
        self._turn = compile_block(
            fold(tree[loop_index].body, bindings | loop_bindings)
        )
        self._closing = compile_block(fold(tree[loop_index + 1 :], bindings))

    def escape(self, text: str) -> str:
        """Double each backslash and insert one after the first character of each control string."""
        if not any(special in text for special in self._specials):
            return text
        return self._to_escape.sub(r"\\\g<0>", text)

    def render(
        self, turns: Sequence[tuple[str, str]], first: int = 0, total: int | None = None
    ) -> tuple[str, list[tuple[int, int]]]:
        """Render (role, content) pairs and return the text and its loss spans.

        ``turns`` is the slice starting at index ``first`` of a conversation with ``total`` turns.
        """
        total = len(turns) if total is None else total
        scope = dict(self._constants)
        buffer = RenderBuffer()
        self._opening(scope, buffer if first == 0 else RenderBuffer())
        for index, (role, content) in enumerate(turns, first):
            message = {"role": self.escape(role), "content": self.escape(content)}
            self._turn(
                scope | {self._message: message, "loop": make_loop_state(index, total)},
                buffer,
            )
        if first + len(turns) == total:
            self._closing(scope, buffer)
        return "".join(buffer.parts), buffer.spans


def build_tagged_template(
    trained_roles: Sequence[str] = ("assistant",), add_generation_prompt: bool = False
) -> ChatTemplate:
    """Build a ``<turn>role<says>text</turn>`` template with loss on ``trained_roles`` content."""
    constants = {
        "trained_roles": [*trained_roles],
        "add_generation_prompt": add_generation_prompt,
    }
    return ChatTemplate(TAGGED_SOURCE, TAGGED_CONTROLS, constants)


def _map_rows(
    texts: DataFrame,
    transform: Callable[[Iterable[dict]], Iterable[dict]],
    schema: pa.Schema,
) -> DataFrame:
    return texts.mapInArrow(
        lambda batches: rows_to_batches(
            transform(batches_to_rows(limit_batch_bytes(batches))), schema
        ),
        from_arrow_schema(schema),
    )


def _turn_order() -> list[Column | str]:
    return [asc_nulls_last("turn"), "role", "text"]


def _assign_segments(turns: DataFrame, size: int) -> DataFrame:
    """Add ``segment``, the row's ``copies`` in it, and ``total`` turns for long conversations.

    Only long conversations are ranked, using range partitioning to spread each across many tasks.
    """
    turn_counts = turns.groupBy("conv_id").count()
    long_ids = scratch_table(turn_counts.where(col("count") > size).select("conv_id"))
    defaults = {"segment": lit(0), "copies": lit(1), "total": lit(None).cast("bigint")}
    if long_ids.isEmpty():
        return turns.withColumns(defaults)
    long_ids = broadcast_if_small(long_ids)
    short_df, long_df = (
        join_null_safe(turns, long_ids, ["conv_id"], how) for how in ("anti", "semi")
    )
    distinct_df = long_df.groupBy(turns.columns).count()
    ranked_df = running_total(distinct_df, ["conv_id"], _turn_order(), col("count"))
    start = col("before")
    end = col("before") + col("count")
    segment = col("segment")
    segment_ids = sequence(
        integer_divide(start, lit(size)), integer_divide(end - 1, lit(size))
    )
    copies = least(end, (segment + 1) * size) - greatest(start, segment * size)
    segmented_df = ranked_df.withColumn("segment", explode(segment_ids)).withColumn(
        "copies", copies
    )
    return short_df.withColumns(defaults).union(
        segmented_df.select(*turns.columns, *defaults)
    )


def format_conversations(
    turns: DataFrame, template: ChatTemplate, segment_turns: int = SEGMENT_TURNS
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training text.

    Returns ``conv_id``, ``segment``, ``text``, ``loss_spans`` (in code points) and ``is_last``.
    Conversations with more than ``segment_turns`` turns are split into segments, numbered from 0,
    that concatenate to the full rendered text. All others produce a single segment.

    A null role or text is treated as empty, and null ids form one conversation. Rows are ordered by
    turn (nulls last), role and text. Duplicate rows count as separate turns, and empty input
    returns no rows. Invalid UTF-8 becomes U+FFFD. Each segment is held in memory by a single task,
    regardless of text length.
    """

    def render(rows: Iterable[dict]) -> Iterator[dict]:
        segments = groupby(rows, itemgetter("conv_id", "segment", "total"))
        for (conv_id, segment, total), segment_rows in segments:
            messages = [
                (row["role"], row["text"])
                for row in segment_rows
                for _ in range(row["copies"])
            ]
            first = segment * segment_turns
            text, spans = template.render(messages, first, total)
            is_last = total in (None, first + len(messages))
            yield dict(zip(_SEGMENT.names, (conv_id, segment, text, spans, is_last)))

    role = sanitized_text("role").alias("role")
    sanitized_df = turns.select(
        turns["conv_id"].cast("bigint"), "turn", role, sanitized_text()
    )
    partitioned_df = _assign_segments(sanitized_df, segment_turns).repartition(
        "conv_id", "segment"
    )
    sorted_df = partitioned_df.sortWithinPartitions(
        "conv_id", "segment", *_turn_order()
    )
    return _map_rows(sorted_df, render, _SEGMENT)


def _digest_conversation(conv_id: int | None, segments: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    stats = {"conv_id": conv_id, "n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for segment in segments:
        text = segment["text"]
        stats["formatted_chars"] += len(text)
        for role, content in _TAGGED_TURN.findall(text):
            stats["n_turns"] += 1
            turns_hash.update(f"{unescape(role)}\n{unescape(content)}\n".encode())
        for span in segment["loss_spans"]:
            loss_text = unescape(text[span["start"] : span["end"]])
            stats["loss_chars"] += len(loss_text)
            loss_hash.update(loss_text.encode())
    return stats | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def compute_audit_digests(segments: DataFrame) -> DataFrame:
    """Compute per-conversation audit digests of text rendered with ``build_tagged_template``.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline. ``loss_sha256``
    covers the unescaped text in the loss spans. Single-segment conversations are hashed without a
    shuffle. Longer ones are shuffled because hashing is sequential: each streams through one task,
    a segment at a time.
    """

    def digest_single_segment(rows: Iterable[dict]) -> Iterator[dict]:
        for row in rows:
            yield (
                _digest_conversation(row["conv_id"], [row])
                if row["segment"] == 0 and row["is_last"]
                else row
            )

    def digest_multi_segment(rows: Iterable[dict]) -> Iterator[dict]:
        return starmap(_digest_conversation, groupby(rows, itemgetter("conv_id")))

    first_pass_df = scratch_table(
        _map_rows(segments, digest_single_segment, _DIGEST_OR_SEGMENT)
    )
    is_digest = col("segment").isNull()
    pending_df = first_pass_df.where(~is_digest).select(_SEGMENT.names)
    sorted_df = pending_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "segment"
    )
    digests_df = first_pass_df.where(is_digest).select(_DIGEST.names)
    return digests_df.union(_map_rows(sorted_df, digest_multi_segment, _DIGEST))
