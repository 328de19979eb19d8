"""Render conversations as training text with loss mask spans."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    floor,
    octet_length,
    sort_array,
    struct,
    xxhash64,
)

from lapsewatch.llm.tasks import map_groups, map_rows
from lapsewatch.llm.template_compiler import CompiledTemplate, Piece, compile_template
from lapsewatch.operators.ordering import with_window_columns

# Per-turn overhead in bytes (excluding text), and a turn's approximate cost in narrow rows.
_TURN_OVERHEAD = 64
_TURN_WEIGHT = 10
_ESCAPED = re.compile(r"\\(?:\\|\(([0-9]+)\))")
_LOSS_SPANS_FIELD = "loss_spans array<struct<start: bigint, end: bigint>>"
_FORMATTED_SCHEMA = (
    "conv_id bigint, first_turn bigint, n_turns bigint, is_whole boolean, "
    f"text string, {_LOSS_SPANS_FIELD}"
)
_DIGESTS_SCHEMA = (
    "digests struct<n_turns: bigint, turns_sha256: string, loss_chars: bigint, "
    "loss_sha256: string, formatted_chars: bigint>"
)


@dataclass(frozen=True)
class ChatTemplate:
    """A chat template's source, control strings (escaped to prevent injection) and constants.

    Inside the loop, each message exposes ``role`` and ``content``, and ``loop`` exposes ``index``,
    ``index0``, ``first``, ``last``, ``length`` and ``previtem.role``. Output between ``generation``
    and ``endgeneration`` is included in the loss mask.
    """

    source: str
    control_strings: tuple[str, ...]
    constants: Mapping[str, object] = field(default_factory=dict)

    def __post_init__(self):
        if not all(
            re.fullmatch(r"[^\\()0-9][^\\]*", token) for token in self.control_strings
        ):
            raise ValueError(
                r"a control string cannot hold \ or begin with a digit or parenthesis"
            )
        self.compiled()

    def compiled(self) -> CompiledTemplate:
        """Compile the template into rendering closures."""
        return compile_template(self.source, self.constants)

    @cached_property
    def _to_escape(self) -> re.Pattern:
        patterns = (
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in self.control_strings
        )
        return re.compile("|".join([r"\\", *patterns]))

    def escape(self, text: str) -> str:
        r"""Double backslashes and encode each control string's first character as ``\(number)``."""
        return self._to_escape.sub(
            lambda match: r"\\" if match[0] == "\\" else rf"\({ord(match[0])})", text
        )


def unescape(text: str) -> str:
    """Reverse ``ChatTemplate.escape``."""
    return _ESCAPED.sub(lambda match: chr(int(match[1])) if match[1] else "\\", text)


TAGGED_TURNS = ChatTemplate(
    r"""
    {%- for message in messages -%}
        {{ '<turn>' ~ message.role ~ '<text>' }}
        {%- if message.role == 'assistant' -%}
            {% generation %}{{ message.content }}{% endgeneration %}
        {%- else -%}
            {{ message.content }}
        {%- endif -%}
        {{ '</turn>\n' }}
    {%- endfor -%}
    {{ '<turn>assistant<text>' if add_generation_prompt }}""",
    control_strings=("<turn>", "<text>", "</turn>"),
    constants={"add_generation_prompt": False},
)
# Matches one turn rendered by TAGGED_TURNS, capturing the role and the text.
TAGGED_TURN = re.compile(r"<turn>(.*?)<text>(.*?)</turn>\n", re.DOTALL)


def format_conversations(
    turns: DataFrame, template: ChatTemplate = TAGGED_TURNS, part_bytes: int = 2**20
) -> DataFrame:
    """Render rows of (``conv_id``, ``turn``, ``role``, ``text``), escaping roles and texts.

    Returns ``conv_id``, ``first_turn`` (0-based), ``n_turns``, ``is_whole``, ``text`` and
    ``loss_spans`` (0-based code point offsets, end exclusive). Conversations larger than
    ``part_bytes`` are split at turn boundaries into parts with ``is_whole`` set to false. Parts are
    rendered by separate tasks and can be concatenated in ``first_turn`` order.

    Null roles and texts are treated as empty strings, and long texts are never split or truncated.
    Null turn numbers sort last, ties are broken by role and then text, and duplicate rows are all
    rendered. Rows with a null ``conv_id`` are dropped, extra columns are ignored, and empty input
    returns no rows.
    """
    turns_df = (
        turns.select(col("conv_id").cast("long"), "turn", "role", "text")
        .filter("conv_id IS NOT NULL")
        .fillna("", ["role", "text"])
        .withColumn("bytes", octet_length("text") + _TURN_OVERHEAD)
    )
    turn = col("turn")
    role = col("role")
    text = col("text")
    order_by = [turn.isNull(), turn, role, text, xxhash64(turn, role, text)]
    windowed_df = with_window_columns(
        turns_df, ["conv_id"], order_by, ["bytes"], ["role"], _TURN_WEIGHT
    )
    part_id = floor((col("running_bytes") - col("bytes")) / part_bytes).alias("part")
    message = struct("position", "group_rows", "previous_role", "role", "text")
    sorted_turns = sort_array(collect_list(message)).alias("turns")
    parts_df = windowed_df.groupBy("conv_id", part_id).agg(sorted_turns)

    def render_parts(records: Iterator[dict]) -> Iterator[tuple]:
        compiled = template.compiled()
        for record in records:
            part_turns = record["turns"]
            metadata = (
                part_turns[0]["position"] - 1,
                len(part_turns),
                len(part_turns) == part_turns[0]["group_rows"],
            )
            yield record["conv_id"], *metadata, *_text_and_spans(
                _render_pieces(template, compiled, part_turns)
            )

    return map_rows(parts_df, render_parts, _FORMATTED_SCHEMA)


def _render_pieces(
    template: ChatTemplate, compiled: CompiledTemplate, turns: list[dict]
) -> list[Piece]:
    pieces: list[Piece] = []
    for turn in turns:
        position = turn["position"]
        num_turns = turn["group_rows"]
        loop = {
            "index": position,
            "index0": position - 1,
            "first": position == 1,
            "last": position == num_turns,
            "length": num_turns,
            "previtem": (
                {"role": template.escape(turn["previous_role"])}
                if position > 1
                else None
            ),
        }
        message = {
            "role": template.escape(turn["role"]),
            "content": template.escape(turn["text"]),
        }
        if loop["first"]:
            compiled.head({}, pieces)
        compiled.turn({compiled.message_name: message, "loop": loop}, pieces)
        if loop["last"]:
            compiled.tail({}, pieces)
    return pieces


def _text_and_spans(pieces: list[Piece]) -> tuple[str, list[tuple[int, int]]]:
    spans, offset = [], 0
    for text, is_generated in pieces:
        if text and is_generated:
            start = spans.pop()[0] if spans and spans[-1][1] == offset else offset
            spans.append((start, offset + len(text)))
        offset += len(text)
    return "".join(text for text, _ in pieces), spans


def parse_formatted_conversations(
    formatted_df: DataFrame, turn_pattern: re.Pattern = TAGGED_TURN
) -> DataFrame:
    """Parse formatted text back into per-conversation counts and digests for auditing.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_chars``
    and ``loss_sha256`` cover the unescaped text in the loss mask. Single-part conversations are
    hashed before the shuffle. A digest must be computed sequentially, so all parts of a multi-part
    conversation are streamed through one task.
    """

    def compute_digests(parts: Iterable[dict]) -> tuple:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for part in parts:
            formatted_chars += len(part["text"])
            for role, text in turn_pattern.findall(part["text"]):
                turns_hash.update(f"{unescape(role)}\n{unescape(text)}\n".encode())
                n_turns += 1
            for span in part["loss_spans"]:
                loss_text = unescape(part["text"][span["start"] : span["end"]])
                loss_hash.update(loss_text.encode())
                loss_chars += len(loss_text)
        return (
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
        )

    def digest_single_part_conversations(parts: Iterator[dict]) -> Iterator[tuple]:
        for part in parts:
            if part["is_whole"]:
                yield part["conv_id"], 0, None, None, compute_digests([part])
            else:
                yield part["conv_id"], part["first_turn"], part["text"], part[
                    "loss_spans"
                ], None

    def finalize_digests(parts: Iterator[dict]) -> Iterator[tuple]:
        first_part = next(parts)
        yield first_part["conv_id"], first_part["digests"] or compute_digests(
            chain([first_part], parts)
        )

    partial_schema = f"conv_id bigint, first_turn bigint, text string, {_LOSS_SPANS_FIELD}, {_DIGESTS_SCHEMA}"
    partial_df = map_rows(
        formatted_df, digest_single_part_conversations, partial_schema
    )
    output_schema = f"conv_id bigint, {_DIGESTS_SCHEMA}"
    digests_df = map_groups(
        partial_df, ["conv_id"], ["first_turn"], finalize_digests, output_schema
    )
    return digests_df.select("conv_id", "digests.*")
