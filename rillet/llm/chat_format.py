"""Formats conversations as training text by a template, and reads them back.

The template marks turns with control strings and tells which text a model is trained
on. Control strings inside the conversation's own texts are escaped, so that nobody can
forge a turn, and unescaped again when the text is read back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.chat_templates import Template
from rillet.llm.ordered import in_order, map_groups

TURNS_TEMPLATE = """\
{% for message in messages %}
<|im_start|>{{ message.role }}
{% if message.role == 'assistant' %}
{% generation %}
{{ message.content }}
{%- endgeneration %}
{% else %}
{{ message.content }}
{%- endif %}
<|im_end|>
{% endfor %}
"""

# A turn as TURNS_TEMPLATE writes it: role, then text.
TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.S)

# A longer conversation comes in several parts, cut between turns.
PART_CHARS = 4_000_000


def escape(text: str) -> str:
    """``text`` with a backslash more between ``<`` and ``|``, where control strings could begin."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text) if "<" in text else text


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text) if "<" in text else text


@cache
def _compiled(source: str, constants: tuple) -> Template:
    return Template(source, dict(constants))


def format_conversations(
    turns: DataFrame, template: str = TURNS_TEMPLATE, constants: dict[str, object] | None = None
) -> DataFrame:
    """Each conversation as one text: ``conv_id, part, text, trained``.

    ``template`` sees the turns as ``messages`` with role and content, in order of
    turn (those without a number first, the same number by role and text), and the
    given ``constants``. ``trained`` lists start and end of the texts a model is
    trained on, in code points. A conversation of more than PART_CHARS characters
    comes in several parts. Null roles and texts count as empty. Rows without a
    conv_id form one conversation. Other columns are ignored.
    """
    given = tuple(sorted((constants or {}).items()))

    def write(conv_id: object, rows: Iterator[tuple]) -> Iterator[tuple]:
        part, texts, spans, at = 0, [], [], 0
        messages = ({"role": escape(role or ""), "content": escape(text or "")} for _, role, text in rows)
        for piece in _compiled(template, given).pieces(messages):
            if piece:
                text, trained = piece
                if trained and text:
                    spans.append((at, at + len(text)))
                texts.append(text)
                at += len(text)
            elif at >= PART_CHARS:
                yield conv_id, part, "".join(texts), spans
                part, texts, spans, at = part + 1, [], [], 0
        if texts or not part:
            yield conv_id, part, "".join(texts), spans

    ordered = in_order(turns.select("conv_id", "turn", "role", "text"), "conv_id", F.asc_nulls_first("turn"), "role", "text")
    return map_groups(
        ordered.select("conv_id", "role", "text"),
        write,
        "conv_id long, part int, text string, trained array<struct<start: int, end: int>>",
    )


def _turns_of(text: str, spans: list[dict]) -> Iterator[tuple[str, str, str]]:
    """Role, text and trained text of every turn in a formatted text, unescaped."""
    at = 0
    for turn in TURN.finditer(text):
        trained = []
        while at < len(spans) and spans[at]["start"] < turn.end():
            trained.append(unescape(text[spans[at]["start"] : spans[at]["end"]]))
            at += 1
        yield unescape(turn[1]), unescape(turn[2]), "".join(trained)


def read_turns(formatted: DataFrame) -> DataFrame:
    """The turns in the texts of ``format_conversations``: ``conv_id, place, role, text, trained``.

    Works for templates that write turns as TURNS_TEMPLATE does. ``trained`` is the
    part of the text that a model is trained on.
    """

    def read(conv_id: object, rows: Iterator[tuple]) -> Iterator[tuple]:
        found = (turn for _, text, spans in rows for turn in _turns_of(text, spans))
        for place, turn in enumerate(found):
            yield conv_id, place, *turn

    return map_groups(
        formatted.select("conv_id", "text", "trained"),
        read,
        "conv_id long, place long, role string, text string, trained string",
    )


def read_digests(formatted: DataFrame) -> DataFrame:
    """What a reader gets back from each conversation, in sizes and digests to compare with the source.

    Returns ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256,
    formatted_chars``. The turns' digest covers role, line break, text, line break
    of each turn; that of the trained text covers nothing between the texts.
    """

    def read(conv_id: object, rows: Iterator[tuple]) -> Iterator[tuple]:
        turns, loss, n_turns, loss_chars, chars = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
        for _, formatted_text, spans in rows:
            chars += len(formatted_text)
            for role, text, trained in _turns_of(formatted_text, spans):
                n_turns += 1
                turns.update(f"{role}\n{text}\n".encode())
                loss_chars += len(trained)
                loss.update(trained.encode())
        yield conv_id, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars

    return map_groups(
        formatted.select("conv_id", "text", "trained"),
        read,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )
