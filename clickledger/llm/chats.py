"""Normalize plain-text chat transcripts with varying speaker markers to one canonical format.

Each line has one of six hidden states: it starts or continues a system, user or assistant turn.
The observations are its speaker marker, if any, and a few line features. Viterbi decoding combines
these with the role transition probabilities to infer the roles of named or unmarked speakers,
without mistaking a line such as "Note: ..." for a new turn.

A conversation too long for one row may be split into parts. Only per-part summaries are grouped
into a single task, which resolves the markers and boundary states, so each part decodes as it
would in the full transcript.
"""

import json
import re
from collections import Counter
from collections.abc import Iterator
from enum import IntEnum
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from clickledger.llm.buffers import sizes_to_offsets, iter_slices
from clickledger.llm.hidden_markov import (
    UNCONSTRAINED,
    HiddenMarkovModel,
    decode_boundary_states,
)
from clickledger.llm.joins import broadcast_if_small
from clickledger.scratch import stage_as_parquet

ROLES = ("system", "user", "assistant")
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

# Known speaker labels for each role, in ROLES order.
_ROLE_LABELS = (
    ("system", "developer", "context"),
    ("user", "human", "customer", "question", "q", "prompt", "instruction"),
    ("assistant", "ai", "bot", "agent", "answer", "a", "response"),
)
_LABEL_TO_ROLE = {
    label: role for role, labels in enumerate(_ROLE_LABELS) for label in labels
}

_LABEL = r"([^\W\d_][\w'.-]{0,23}(?: \w{1,12})?)"
_MARKER_STYLES = (
    rf"<\|im_start\|>{_LABEL}",
    rf"<\|?{_LABEL}\|?>",
    rf"\[{_LABEL}\]:?",
    rf"#{{1,4}} ?{_LABEL}(?::|$)",
    rf"\*\*{_LABEL}(?::\*\*|\*\*:)",
    rf"{_LABEL}:(?!\S)",
)
_MARKER = re.compile(rf"(?:\[[\d:/ -]+\] )?(?:{'|'.join(_MARKER_STYLES)}) ?")
_SLICE_BYTES = 1 << 21
_CORPUS_WEIGHT = 0.8
_PART_KEY = ("conv_id", "part")

_CHAT_TYPE = pa.struct(
    {
        "turns": pa.list_(pa.struct({"role": pa.string(), "text": pa.string()})),
        "chat": pa.string(),
        "assistant_spans": pa.list_(
            pa.struct({"start": pa.int32(), "end": pa.int32()})
        ),
    }
)


class Cue(IntEnum):
    """Speaker cue observed at the start of a line."""

    SYSTEM, USER, ASSISTANT = range(3)
    FIRST_NAME, SECOND_NAME, ONLY_NAME, STRAY_LABEL, PREAMBLE, PARAGRAPH, NOTHING = (
        range(3, 10)
    )


# States 0-2 start a turn for each role, and states 3-5 continue it. The tables hold the initial
# weights, the transition weights, and the emission weights for the cues and the features below.
PRIOR = HiddenMarkovModel.from_weights(
    [20, 75, 5, 0, 0, 0],
    [[1, 55, 4, 40, 0, 0], [0.5, 2, 47, 0, 50, 0], [0.5, 33, 1.5, 0, 0, 65]] * 2,
    [
        [80, 0.001, 0.001, 0.1, 0.1, 0.1, 0.1, 10, 10, 0.001],
        [0.001, 70, 0.001, 15, 0.05, 5, 0.1, 1, 10, 0.001],
        [0.001, 0.001, 70, 0.05, 15, 5, 0.1, 1, 10, 0.001],
        *[[0.01, 0.01, 0.01, 0.05, 0.05, 0.2, 2, 0, 0.5, 97]] * 3,
    ],
    # Whether the line follows text, a blank line or a question.
    [[4, 5, 1], [4, 5, 1], [3, 4, 3], *[[7, 2, 1]] * 3],
    # Line length bucket: under 16, 64 or 256 characters, or longer.
    [[1, 1, 1, 1]] * 6,
)


class _Line(NamedTuple):
    """Offsets and speaker marker of a non-blank line. ``body`` is the offset after the marker."""

    start: int
    body: int
    end: int
    style: int | None
    label: str | None
    new_paragraph: bool


class _Context(NamedTuple):
    """Conversation context needed to decode a part. The defaults describe an unsplit transcript."""

    style: int | None
    cue_of: dict[str, int]
    opens: bool = True
    after_blank: bool = True
    after_question: bool = False
    ends: tuple[int, int] = (UNCONSTRAINED, UNCONSTRAINED)


def _parse_lines(transcript: str, after_blank: bool = True) -> list[_Line]:
    """Parse non-blank lines, ignoring markers and paragraph breaks inside closed code fences."""
    raw_lines = transcript.split("\n")
    fences = [index for index, line in enumerate(raw_lines) if line.count("```") % 2]
    code_blocks = zip(fences[::2], fences[1::2])
    fenced = {
        index for first, last in code_blocks for index in range(first + 1, last + 1)
    }
    lines, start = [], 0
    for index, line in enumerate(raw_lines):
        is_blank = not line.strip()
        end = start + len(line)
        if marker := index not in fenced and _MARKER.match(line):
            style = marker.lastindex
            label = marker[style].lower()
            lines.append(
                _Line(start, start + marker.end(), end, style, label, after_blank)
            )
        elif not is_blank:
            lines.append(
                _Line(
                    start, start, end, None, None, after_blank and index not in fenced
                )
            )
        start, after_blank = end + 1, is_blank
    return lines


def _count_markers(lines: list[_Line]) -> Counter:
    """Count lines per (style, label), including unmarked lines, in order of first appearance."""
    return Counter((line.style, line.label) for line in lines)


def _detect_marker_style(markers: Counter) -> int | None:
    """Detect the marker style, assuming that a transcript uses only one.

    Prefer the style of the first known role label, then that of the first line, then the first
    style with at least two distinct labels.
    """
    labels_per_style = Counter(style for style, _ in markers if style)
    fallback = next(
        (style for style, count in labels_per_style.items() if count > 1), None
    )
    first = next((style for style, _ in markers), None)
    return (
        next((style for style, label in markers if label in _LABEL_TO_ROLE), first)
        or fallback
    )


def _infer_speakers(markers: Counter) -> _Context:
    """Infer a full transcript's marker style and map its speaker labels to cues.

    The most frequent unknown labels in that style are candidates for roles with no known label.
    """
    style = _detect_marker_style(markers)
    labels = Counter(
        {
            label: n
            for (line_style, label), n in markers.items()
            if style and line_style == style
        }
    )
    label_to_cue = {
        label: Cue(_LABEL_TO_ROLE[label]) for label in labels if label in _LABEL_TO_ROLE
    }
    n_missing_roles = len({Cue.USER, Cue.ASSISTANT} - set(label_to_cue.values()))
    candidates = [
        label for label, _ in labels.most_common() if label not in label_to_cue
    ][:n_missing_roles]
    name_cues = (
        (Cue.FIRST_NAME, Cue.SECOND_NAME) if len(candidates) == 2 else (Cue.ONLY_NAME,)
    )
    label_to_cue.update(
        zip((label for label in labels if label in candidates), name_cues)
    )
    return _Context(style, label_to_cue)


def _classify_markers(lines: list[_Line], context: _Context) -> list[int]:
    """Map each line's marker to a cue using the conversation context."""
    style = context.style
    label_to_cue = context.cue_of

    def classify_line(line: _Line) -> int:
        if style and line.style == style and line.label in label_to_cue:
            return label_to_cue[line.label]
        if style and context.opens and line is lines[0]:
            return Cue.PREAMBLE
        if line.new_paragraph and not style:
            return Cue.PARAGRAPH
        return Cue.STRAY_LABEL if line.style else Cue.NOTHING

    return list(map(classify_line, lines))


def _extract_features(
    transcripts: list[str], contexts: list[str | None]
) -> tuple[list[list[_Line]], np.ndarray, np.ndarray, np.ndarray]:
    """Return parsed lines, stacked line features, and per-transcript offsets and boundary states.

    Each context is a JSON-encoded ``_Context`` for a part, or None for an unsplit transcript.
    """
    parsed, features, boundary_states = [], [], []
    for transcript, context_json in zip(transcripts, contexts, strict=True):
        if context_json:
            context = _Context(*json.loads(context_json))
            lines = _parse_lines(transcript, context.after_blank)
        else:
            lines = _parse_lines(transcript)
            context = _infer_speakers(_count_markers(lines))
        after_question = context.after_question
        for line, cue in zip(lines, _classify_markers(lines, context), strict=True):
            length = line.end - line.body
            length_bucket = (length >= 16) + (length >= 64) + (length >= 256)
            features += (
                int(cue),
                2 if after_question else line.new_paragraph,
                length_bucket,
            )
            after_question = transcript.endswith("?", line.start, line.end)
        parsed.append(lines)
        boundary_states.append(context.ends)
    offsets = sizes_to_offsets(list(map(len, parsed)))
    return (
        parsed,
        np.array(features, np.int8).reshape(-1, 3),
        offsets,
        np.array(boundary_states),
    )


def _iter_turns(
    transcript: str, lines: list[_Line], states: list[int]
) -> Iterator[tuple[str, str]]:
    turn_starts = [
        index for index, state in enumerate(states) if state < len(ROLES) or not index
    ]
    for first, stop in pairwise([*turn_starts, len(lines)]):
        is_continuation, role = divmod(states[first], len(ROLES))
        start = lines[first].start if is_continuation else lines[first].body
        text = transcript[start : lines[stop - 1].end]
        yield ROLES[role], text.rstrip().removesuffix(TURN_END).strip("\n")


def render_chatml(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """Return the turns as ChatML, plus the spans to train on (assistant text and end tags).

    ChatML tags within the text are escaped to prevent turn injection.
    """
    chunks, spans, offset = [], [], 0
    for role, text in turns:
        for tag in (TURN_START, TURN_END):
            text = text.replace(tag, tag.replace("|", "\\|"))
        header = f"{TURN_START}{role}\n"
        chunks.append(f"{header}{text}{TURN_END}\n")
        if role == "assistant":
            spans.append((offset + len(header), offset + len(chunks[-1]) - 1))
        offset += len(chunks[-1])
    return "".join(chunks), spans


def _normalize_transcript() -> Column:
    return F.replace(F.coalesce("transcript", F.lit("")), F.lit("\r\n"), F.lit("\n"))


def _summarize_part(text: str) -> str:
    """Summarize a part as JSON: marker counts and flags for a trailing blank line and question."""
    lines = _parse_lines(text)
    ends_in_question = bool(lines) and text.endswith(
        "?", lines[-1].start, lines[-1].end
    )
    return json.dumps(
        [
            list(_count_markers(lines).items()),
            not text.rpartition("\n")[2].strip(),
            ends_in_question,
        ]
    )


def _resolve_part_contexts(parts: pa.Table) -> pa.Table:
    """Build ``_context`` for each non-blank part of a conversation from the part summaries."""
    parts = parts.sort_by("part")
    markers = Counter()
    flags_by_index = {}
    after_blank = True
    after_question = False
    for index, summary in enumerate(parts["outline"]):
        part_markers, ends_in_blank, ends_in_question = json.loads(summary.as_py())
        if part_markers:
            flags_by_index[index] = (not markers, after_blank, after_question)
            markers.update({tuple(marker): n for marker, n in part_markers})
            after_question = ends_in_question
        after_blank = ends_in_blank
    style, label_to_cue, *_ = _infer_speakers(markers)
    contexts = [
        json.dumps(_Context(style, label_to_cue, *flags))
        for flags in flags_by_index.values()
    ]
    keys = parts.select(_PART_KEY).take(pa.array(list(flags_by_index), pa.int64()))
    return keys.append_column("_context", pa.array(contexts, pa.string()))


def _join_parts(parts: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
    """Join a lookup table with at most one row per part. Null IDs count as one conversation."""
    keyed = lookup.withColumn("_key", F.struct(*_PART_KEY)).drop(*_PART_KEY)
    keyed = broadcast_if_small(
        stage_as_parquet(keyed, "chat-parts"), F.octet_length(F.to_json(F.struct("*")))
    )
    return parts.join(keyed, F.struct(*_PART_KEY) == F.col("_key"), how).drop("_key")


def _extract_part_features(transcripts: DataFrame) -> DataFrame | None:
    """Return per-part ``_context`` and ``features`` for split conversations, or None if none exist."""

    @F.arrow_udf("string")
    def summarize(texts: pa.Array) -> pa.Array:
        return pa.array([_summarize_part(text.as_py()) for text in texts], pa.string())

    @F.arrow_udf("binary")
    def encode_features(texts: pa.Array, contexts: pa.Array) -> pa.Array:
        matrices = (
            _extract_features([text.as_py()], [ctx.as_py()])[1]
            for text, ctx in zip(texts, contexts)
        )
        return pa.array([matrix.tobytes() for matrix in matrices], pa.binary())

    is_multipart = F.count("*").over(Window.partitionBy("conv_id")) > 1
    keys = (
        transcripts.select(*_PART_KEY, is_multipart.alias("several"))
        .where("several")
        .drop("several")
    )
    if keys.isEmpty():
        return None
    parts = _join_parts(transcripts.select(*_PART_KEY, "transcript"), keys, "left_semi")
    contexts = (
        parts.select(*_PART_KEY, summarize(_normalize_transcript()).alias("outline"))
        .groupBy("conv_id")
        .applyInArrow(
            _resolve_part_contexts, keys.withColumn("_context", F.lit("")).schema
        )
    )
    features = encode_features(_normalize_transcript(), "_context").alias("features")
    part_features = _join_parts(transcripts, contexts, "inner").select(
        *_PART_KEY, "_context", features
    )
    return stage_as_parquet(part_features, "chat-features")


def _with_context(
    transcripts: DataFrame, part_features: DataFrame | None, model: HiddenMarkovModel
) -> DataFrame:
    """Add ``_context``, including the conversation's Viterbi states at the part boundaries."""
    if part_features is None:
        return transcripts.withColumn("_context", F.lit(None).cast("string"))
    n_states = len(model.tables[0])

    @F.arrow_udf("array<double>")
    def score_parts(features: pa.Array) -> pa.Array:
        matrices = (
            np.frombuffer(buffer, np.int8).reshape(-1, 3)
            for buffer in features.to_pylist()
        )
        return pa.array(
            [model.crossing(matrix).ravel() for matrix in matrices],
            pa.list_(pa.float64()),
        )

    def resolve_boundary_states(parts: pa.Table) -> pa.Table:
        parts = parts.sort_by("part")
        scores = parts["crossing"].combine_chunks().flatten().to_numpy()
        boundary_states = decode_boundary_states(
            scores.reshape(-1, n_states + 1, n_states)
        )
        contexts = [
            json.dumps(_Context(*json.loads(context))._replace(ends=states))
            for context, states in zip(
                parts["_context"].to_pylist(), boundary_states, strict=True
            )
        ]
        return parts.select(_PART_KEY).append_column("_context", pa.array(contexts))

    contexts = (
        part_features.select(
            *_PART_KEY, "_context", score_parts("features").alias("crossing")
        )
        .groupBy("conv_id")
        .applyInArrow(resolve_boundary_states, part_features.drop("features").schema)
    )
    return _join_parts(transcripts, contexts, "left")


def _count_paths(transcripts: DataFrame, model: HiddenMarkovModel) -> np.ndarray:
    def compute_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_slices(batch["text"], _SLICE_BYTES):
                texts, contexts = (
                    batch[name][rows].to_pylist() for name in ("text", "_context")
                )
                counts = model.counts(*_extract_features(texts, contexts)[1:])
                yield pa.record_batch({"cell": np.arange(len(counts)), "n": counts})

    totals = np.zeros(sum(table.size for table in model.tables))
    partial_counts = transcripts.mapInArrow(compute_counts, "cell long, n long")
    for cell, n in partial_counts.groupBy("cell").sum("n").collect():
        totals[cell] = n
    return totals


def fit_role_model(
    transcripts: DataFrame, passes: int = 2, in_parts: bool = False
) -> HiddenMarkovModel:
    """Adapt ``PRIOR`` to the ``transcript`` column using unsupervised Viterbi training.

    For ``in_parts``, see ``format_chats``.
    """
    part_features = _extract_part_features(transcripts) if in_parts else None
    model = PRIOR
    for _ in range(passes):
        with_context = _with_context(transcripts, part_features, model)
        texts = with_context.select(_normalize_transcript().alias("text"), "_context")
        model = PRIOR.adapted(_count_paths(texts, model), _CORPUS_WEIGHT)
    return model


def format_chats(
    transcripts: DataFrame, model: HiddenMarkovModel = PRIOR, in_parts: bool = False
) -> DataFrame:
    """Parse ``transcript`` and add ``turns`` (role, text), ``chat`` and ``assistant_spans``.

    Existing columns with these names are overwritten; all rows and other columns are preserved.
    A null or blank transcript yields no turns and an empty chat. Ties between roles are broken in
    ``ROLES`` order. Long transcripts are not truncated, duplicate rows are each formatted, and
    empty input produces empty output.

    With ``in_parts``, rows sharing a ``conv_id`` form one transcript, ordered by their unique
    ``part`` numbers. Each part boundary represents a line break outside any code fence. Lines get
    the same roles as in the unsplit transcript, and a turn that spans a boundary continues as the
    first turn of the next part.
    """

    @F.arrow_udf(from_arrow_type(_CHAT_TYPE))
    def canonical_chat(batch: pa.Array, contexts: pa.Array) -> pa.Array:
        chunks = []
        for rows in iter_slices(batch, _SLICE_BYTES):
            texts = batch[rows].to_pylist()
            parsed, features, offsets, boundary_states = _extract_features(
                texts, contexts[rows].to_pylist()
            )
            paths = np.split(
                model.viterbi(features, offsets, boundary_states), offsets[1:-1]
            )
            chats = [
                list(_iter_turns(*args))
                for args in zip(texts, parsed, map(list, paths), strict=True)
            ]
            chunks.append(
                pa.array(
                    [(turns, *render_chatml(turns)) for turns in chats], _CHAT_TYPE
                )
            )
        return pa.concat_arrays(chunks)

    with_context = _with_context(
        transcripts, _extract_part_features(transcripts) if in_parts else None, model
    )
    formatted = canonical_chat(_normalize_transcript(), "_context")
    columns = {field.name: formatted[field.name] for field in _CHAT_TYPE}
    return with_context.withColumns(columns).drop("_context")
