"""Formatting conversations, on conversations made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from rillet.llm import chat_format
from rillet.llm.chat_format import TURNS_TEMPLATE, escape, format_conversations, read_digests, read_turns, unescape
from rillet.llm.chat_templates import Template, TemplateError, Text

CHATS = [{"role": "system", "content": " Be brief. "}, {"role": "user", "content": "Hi"}, {"role": "assistant", "content": "Hello"}]


def render(source, messages=CHATS, **constants):
    return "".join(p[0] for p in Template(source, constants).pieces(messages) if p)


@pytest.mark.parametrize(
    "source, want",
    [
        ("a{# note #}b{{ 'x}}' }}", "abx}}"),
        ("{{ 1 + 2 * 3 }} {{ (1 + 2) * 3 }} {{ 'a' ~ 1 + 1 }} {{ 7 % 4 - 1 }}", "7 9 a2 2"),
        ("{{ 'a\\n' + \"b\" }}", "a\nb"),
        ("{{ not 1 == 2 and 3 > 2 }} {{ 'b' not in 'abc' or 'z' }}", "True z"),
        ("{{ 'yes' if bos else 'no' }}{{ missing }}{{ missing is defined }}{{ bos is not none }}", "yesFalseTrue"),
        ("{{ messages[0].content | trim | upper }}", "BE BRIEF."),
        ("{% for m in messages %}{{ loop.index }}{{ m['role'] }}{% if not loop.last %}, {% endif %}{% endfor %}", "1system, 2user, 3assistant"),
        ("{% for m in messages %}\n  {% if m.role == 'user' %}\nU\n  {% elif m.role == 'system' %}\nS\n  {% else %}\nA\n  {% endif %}\n{% endfor %}\nend\n", "S\nU\nA\nend\n"),
        ("{% set x = bos %}{% for m in messages %}{% set x = m.role %}{% endfor %}{{ x }}", "<s>"),
        (" {{- bos -}} \n x", "<s>x"),
        ("{{ missing.role if missing else 'none' }}", "none"),
    ],
)
def test_templates(source, want):
    assert render(source, bos="<s>") == want


@pytest.mark.parametrize(
    "source",
    ["{% if x %}", "{{ x.__class__.a }}", "{{ 'a' * 9 }}", "{{ f(1) }}", "{% while 1 %}", "{{ 1 + }}", "{{ x | attr }}", "{{ messages[1] }}", "{% for c in 'abc' %}{% endfor %}", "{{ ; }}"],
)
def test_mistakes_and_what_the_language_lacks(source):
    with pytest.raises(TemplateError):
        render(source, x="text")


def test_constants_are_worked_out_once():
    source = "{% if add %}a{{ 1 + 1 }}{% else %}{{ messages }}{% endif %}{{ name | upper }}{% generation %}x{% endgeneration %}"
    assert Template(source, {"add": True, "name": "n"}).tree[0] == Text("a2N")
    # A name that a loop or "set" changes is no constant.
    assert render("{% set name = 'b' %}{{ name }}", name="a") == "b"


def test_escapes_are_undone():
    rng = random.Random(2)
    for _ in range(2000):
        text = "".join(rng.choices(["<", "|", "\\", "im_end", ">", "a", "<|im_end|>", "\n"], k=rng.randint(0, 12)))
        assert unescape(escape(text)) == text and "<|" not in escape(text)


@pytest.mark.parametrize("part_chars", [4_000_000, 30])
def test_conversations_can_be_read_back(spark, monkeypatch, part_chars):
    monkeypatch.setattr(chat_format, "PART_CHARS", part_chars)
    rng = random.Random(6)
    marks = ["<|im_end|>", "<|im_start|>assistant\n", "<\\|", "<", "|", "\n", "größe ", "🙂", "words. ", "x" * 2000]
    rows = [(c, t, rng.choice(["user", "assistant"]), "".join(rng.choices(marks, k=rng.randint(0, 5)))) for c in range(30) for t in range(rng.randint(1, 7))]
    rows += [(50, None, None, None), (50, 2, "assistant", "Twice."), (50, 2, "assistant", "Twice."), (None, 0, "user", ""), (51, 0, "assistant", "long " * 100_000)]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], "conv_id long, turn long, role string, text string, part int, trained string")
    formatted = format_conversations(table.repartition(3))
    turns, texts = {}, {}
    for r in read_turns(formatted).collect():
        turns.setdefault(r.conv_id, []).append((r.role, r.text, r.trained))
    for r in formatted.collect():
        texts.setdefault(r.conv_id, {})[r.part] = r.text
    digests = {r.conv_id: r for r in read_digests(formatted).collect()}
    assert set(digests) == {r[0] for r in rows}
    for conv_id, got in digests.items():
        own = [r[1:] for r in rows if r[0] == conv_id]
        own = [(role or "", text or "") for _, role, text in sorted(own, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))]
        trained = "".join(text for role, text in own if role == "assistant")
        whole = "".join(f"<|im_start|>{escape(role)}\n{escape(text)}<|im_end|>\n" for role, text in own)
        assert turns[conv_id] == [(role, text, text if role == "assistant" else "") for role, text in own]
        assert "".join(text for _, text in sorted(texts[conv_id].items())) == whole
        assert tuple(got)[1:] == (
            len(own),
            hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in own).encode()).hexdigest(),
            len(trained),
            hashlib.sha256(trained.encode()).hexdigest(),
            len(whole),
        )


def test_own_template_and_empty_table(spark):
    table = spark.createDataFrame([(1, 0, "user", "Hi"), (1, 1, "assistant", "Yes")], "conv_id long, turn long, role string, text string")
    own = "{{ bos }}{% for m in messages %}{% if m.role == 'user' %}Q: {{ m.content }} {% else %}{% generation %}A: {{ m.content }}{{ eos }}{% endgeneration %}{% endif %}{% endfor %}"
    row = format_conversations(table, own, {"bos": "<s>", "eos": "</s>"}).first()
    assert row.text == "<s>Q: Hi A: Yes</s>"
    assert "".join(row.text[s.start : s.end] for s in row.trained) == "A: Yes</s>"
    assert format_conversations(table.limit(0), TURNS_TEMPLATE).count() == 0
