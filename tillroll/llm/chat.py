"""Laying out conversations as training text, with the parts that a model learns to write marked.

The layout is a template (see :mod:`tillroll.llm.template`), compiled once per task.  Control strings
that stand inside a message are escaped, so that no message can end its own turn or begin another's,
and reading the text back gives every message as it was.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import map_batches
from tillroll.llm.template import compile_template

#: Turns between markers; what assistants say is learned.
TEMPLATE = """\
{% for message in messages -%}
<|im_start|>{{ message.role | heading }}
{% if message.role == 'assistant' %}{% generation %}{{ message.text | escape }}{% endgeneration %}
{%- else %}{{ message.text | escape }}{% endif %}<|im_end|>
{% endfor %}{% if prompt %}<|im_start|>assistant
{% endif %}"""

#: Characters after which a conversation goes on in a further row.
PART_CHARS = 1 << 22

_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    r"""Put a backslash into every ``<|``, and one more into those that have some: ``<\|``, ``<\\|``."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    """The text that :func:`escape` was given."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def heading(text: str) -> str:
    """Escaped text on a single line."""
    return escape(text).replace("\\", "\\\\").replace("\n", "\\n")


def unheading(text: str) -> str:
    """The text that :func:`heading` was given."""
    return unescape(re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], text))


FILTERS = {"escape": escape, "heading": heading, "trim": str.strip}


def formatted_conversations(
    conversations: DataFrame, template: str = TEMPLATE, prompt: bool = False, part_chars: int = PART_CHARS
) -> DataFrame:
    """``conv_id``, ``part``, ``formatted`` text and ``learned``, the spans (start, end) to be learned.

    Messages (``conv_id``, ``turn``, ``role``, ``text``) follow each other by turn; equal turns by role
    and text, and those without a turn come last.  A missing role or text is an empty one, and
    repeated rows are said again.  ``prompt`` ends each conversation where an assistant would begin.
    Nearly every conversation is one row, part 0; a very long one goes on in further rows, cut
    between messages' pieces, so that no task ever holds it whole.  The template may loop over
    ``messages`` once.
    """
    compile_template(template, FILTERS)  # a faulty template fails here, not in a task
    rows = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_last(), "role", "text")

    def lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        write = compile_template(template, FILTERS)
        for conv_id, messages in groupby(_rows(batches, "conv_id", "role", "text"), itemgetter(0)):
            pieces = write({"messages": ({"role": r, "text": t} for _, r, t in messages), "prompt": prompt})
            for part, (text, learned) in enumerate(_parts(pieces, part_chars)):
                spans = pa.array([[{"start": a, "end": b} for a, b in learned]], _SPANS)
                found = [pa.array([conv_id], pa.int64()), pa.array([part], pa.int32()), pa.array([text]), spans]
                yield pa.RecordBatch.from_arrays(found, ["conv_id", "part", "formatted", "learned"])

    schema = "conv_id long, part int, formatted string, learned array<struct<start:long,end:long>>"
    return map_batches(rows.withColumn("conv_id", F.col("conv_id").cast("long")), _gathered(lay_out), schema)


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def _rows(batches: Iterable[pa.RecordBatch], *columns: str) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[batch.column(c).to_pylist() for c in columns], strict=True)


def _gathered(function, rows: int = 1000, room: int = 8 << 20):
    """Join the small batches that ``function`` gives until they hold enough rows or bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in function(batches):
            held.append(batch)
            size += batch.nbytes
            if len(held) >= rows or size >= room:
                yield from pa.Table.from_batches(held).combine_chunks().to_batches()
                held, size = [], 0
        if held:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()

    return run


def _parts(pieces: Iterable[tuple[str, bool]], room: int) -> Iterator[tuple[str, list[tuple[int, int]]]]:
    """Text of about ``room`` characters at most, unless one piece is longer, with the learned spans in it."""
    texts, spans, at = [], [], 0
    for text, learned in pieces:
        if texts and at + len(text) > room:
            yield "".join(texts), spans
            texts, spans, at = [], [], 0
        texts.append(text)
        if learned:
            spans.append((at, at + len(text)))
        at += len(text)
    yield "".join(texts), spans


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What a reader of :func:`formatted_conversations` gets back, as one row of digests per conversation.

    ``turns_sha256`` covers role, line feed, text and line feed of each of ``n_turns`` turns,
    ``loss_sha256`` the ``loss_chars`` characters to be learned, all unescaped.  Expects the rows as that
    function leaves them, in the default template.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv_id, parts in groupby(_rows(batches, "conv_id", "formatted", "learned"), itemgetter(0)):
            turns, loss = hashlib.sha256(), hashlib.sha256()
            n_turns = loss_chars = chars = 0
            rest = ""
            for _, text, learned in parts:
                chars += len(text)
                for span in learned:
                    said = unescape(text[span["start"] : span["end"]])
                    loss_chars += len(said)
                    loss.update(said.encode())
                rest, end = rest + text, 0
                for turn in _TURN.finditer(rest):
                    n_turns, end = n_turns + 1, turn.end()
                    turns.update(f"{unheading(turn[1])}\n{unescape(turn[2])}\n".encode())
                rest = rest[end:]
            row = [conv_id, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars]
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, _DIGEST_TYPES, strict=True)], _DIGESTS)

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return map_batches(formatted, _gathered(read), schema)


_DIGESTS = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
_DIGEST_TYPES = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
