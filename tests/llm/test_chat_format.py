"""Templates: parsing, folding and rendering; formatted conversations can be read back."""

import hashlib

import pytest

from tessera.llm import chat_format as chat


def render(source, **values):
    return "".join(text for text, _ in chat.Template(source).render(values))


def test_language():
    assert render('{% for m in ms %}{{ m.a | upper }}{% if m.a == "x" and not m.b %}!{% else %}{{ "-" + m.a }}{% endif %};{% endfor %}',
                  ms=[{"a": "x", "b": 0}, {"a": "y", "b": 1}]) == "X!;Y-y;"
    assert list(chat.Template("a{% generation %}{{ t }}{% endgeneration %}").render({"t": "b"})) == [("a", False), ("b", True)]
    assert chat.Template('a{{ "b" | upper }}{% if 1 == 2 %}c{% else %}d{% endif %}').tree == ("all", [("text", "aBd")])


@pytest.mark.parametrize("source", ["{% for x in y %}", "{{ a | system }}", "{{ }}", "{% import os %}", "{{ (a }}", "{{ a b }}", "{{ a; }}"])
def test_wrong_templates_are_refused(source):
    with pytest.raises(chat.TemplateError):
        chat.Template(source)


def test_round_trip(spark):
    # made up for the test
    odd = ["\\", "<turn>", "<\\turn>", "</turn></turn>", "<text>\\<", "a\nb", "", None, "é𝒳" * 40_000]
    turns = [(c, t, "assistant" if t % 2 else "user", odd[(c + t) % len(odd)], 1) for c in range(9) for t in range(7)] + [(None, None, None, None, 1)]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, part int").repartition(5)
    got = {r["conv_id"]: r for r in chat.conversation_digests(df).collect()}
    assert len(got) == 10 and got[None]["n_turns"] == 1
    for c in range(9):
        own = [(r, x or "") for k, _, r, x, _ in turns if k == c]
        learnt = "".join(x for r, x in own if r == "assistant")
        assert got[c]["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{x}\n" for r, x in own).encode()).hexdigest()
        assert (got[c]["n_turns"], got[c]["loss_chars"]) == (7, len(learnt))
        assert got[c]["loss_sha256"] == hashlib.sha256(learnt.encode()).hexdigest()
    assert chat.conversation_digests(df.limit(0)).count() == 0
