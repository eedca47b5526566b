"""Chat formatting: templates compiled to Python closures, with marks around what the model shall generate.

A template is text with ``{{ expression }}`` and the blocks ``for``, ``if``
(``else``) and ``generation``. It is parsed into a syntax tree, constant parts
are folded, and each node becomes a closure. The language is closed: it reads
the given values and a fixed set of filters, nothing else.

Control strings inside a text are escaped with a backslash and can be restored.
Conversations stream through: turns arrive sorted, and the output is written in
parts, so neither a conversation nor its rendering is ever held whole.

Defined results: null roles and texts are empty; turns that repeat a number are
all kept, in the order of role and text; turns without conversation id form one conversation.
"""

from __future__ import annotations

import hashlib
import itertools
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CONTROLS = ["<turn>", "<text>", "</turn>"]
CHAT = """{% for turn in turns %}<turn>{{ turn.role | escape }}<text>\
{% if turn.role == "assistant" %}{% generation %}{{ turn.text | escape }}{% endgeneration %}\
{% else %}{{ turn.text | escape }}{% endif %}</turn>{% endfor %}"""
#: Characters of one output row, unless a single turn is longer.
PART = 1 << 16


def escape(text: str) -> str:
    """Break up control strings; ``unescape`` restores the text."""
    text = text.replace("\\", "\\\\")
    for c in CONTROLS:
        text = text.replace(c, c[0] + "\\" + c[1:])
    return text


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


FILTERS: dict[str, Callable] = {"escape": escape, "upper": str.upper, "lower": str.lower, "trim": str.strip}


class TemplateError(ValueError):
    pass


class Template:
    """``render(values)`` yields (text, generated) pieces."""

    _PIECES = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.DOTALL)
    _TOKENS = re.compile(r"""\s*(?:("(?:[^"\\]|\\.)*")|(\d+)|(==|!=|[|+().])|([A-Za-z_]\w*))""")

    def __init__(self, source: str):
        self._parts = [p for p in self._PIECES.split(source) if p]
        tree, end = self._block(())
        self.tree = fold(tree)
        self.render = compile_node(self.tree)

    # blocks: ("text", s) ("put", expr) ("all", nodes) ("for", name, expr, node) ("if", expr, node, node) ("mark", node)
    def _block(self, until: tuple) -> tuple[tuple, str]:
        nodes = []
        while self._parts:
            part = self._parts.pop(0)
            if part.startswith("{{"):
                nodes.append(("put", self._expression(part[2:-2])))
            elif not part.startswith("{%"):
                nodes.append(("text", part))
            else:
                word, _, rest = part[2:-2].strip().partition(" ")
                if word in until:
                    return ("all", nodes), word
                nodes.append(self._statement(word, rest))
        if until:
            raise TemplateError(f"{until[-1]} is missing")
        return ("all", nodes), ""

    def _statement(self, word: str, rest: str) -> tuple:
        if word == "for":
            name, _, values = rest.partition(" in ")
            return "for", name.strip(), self._expression(values), self._block(("endfor",))[0]
        if word == "if":
            yes, end = self._block(("else", "endif"))
            return "if", self._expression(rest), yes, self._block(("endif",))[0] if end == "else" else ("all", [])
        if word == "generation":
            return "mark", self._block(("endgeneration",))[0]
        raise TemplateError(f"unknown statement {word!r}")

    # expressions: ("const", v) ("name", n) ("field", e, n) ("filter", e, n) ("==" | "!=" | "+" | "and" | "or", a, b) ("not", e)
    def _expression(self, source: str) -> tuple:
        tokens, at = [], 0
        while source[at:].strip():
            m = self._TOKENS.match(source, at)
            if not m:
                raise TemplateError(f"can't read {source[at:]!r}")
            tokens.append((m.lastindex, m[m.lastindex]))
            at = m.end()
        out = self._binary(tokens, 0)
        if tokens:
            raise TemplateError(f"unexpected {tokens[0][1]!r}")
        return out

    _LEVELS = (("or",), ("and",), ("==", "!="), ("+",))

    def _binary(self, tokens: list, level: int) -> tuple:
        if level == len(self._LEVELS):
            return self._value(tokens)
        out = self._binary(tokens, level + 1)
        while tokens and tokens[0][1] in self._LEVELS[level] and tokens[0][0] > 2:
            out = (tokens.pop(0)[1], out, self._binary(tokens, level + 1))
        return out

    def _value(self, tokens: list) -> tuple:
        if not tokens:
            raise TemplateError("an expression ends too early")
        kind, word = tokens.pop(0)
        if kind == 1:
            out = ("const", re.sub(r"\\(.)", lambda m: {"n": "\n", "t": "\t"}.get(m[1], m[1]), word[1:-1]))
        elif kind == 2:
            out = ("const", int(word))
        elif word == "not":
            return "not", self._value(tokens)
        elif word == "(":
            out = self._binary(tokens, 0)
            if not tokens or tokens.pop(0)[1] != ")":
                raise TemplateError(") is missing")
        elif kind == 4:
            out = ("name", word)
        else:
            raise TemplateError(f"unexpected {word!r}")
        while tokens and tokens[0][1] in (".", "|") and tokens[0][0] == 3:
            kind = tokens.pop(0)[1]
            name = tokens.pop(0)[1] if tokens else ""
            if kind == "|" and name not in FILTERS:
                raise TemplateError(f"unknown filter {name!r}")
            out = ("field" if kind == "." else "filter", out, name)
        return out


OPERATIONS: dict[str, Callable] = {"==": lambda a, b: a == b, "!=": lambda a, b: a != b, "+": lambda a, b: a + b,
                                   "and": lambda a, b: a and b, "or": lambda a, b: a or b}


def fold(node: tuple) -> tuple:
    """Compute what doesn't depend on values: constant expressions, dead branches, neighbouring text."""
    kind, *rest = node
    if kind in ("text", "const", "name"):
        return node
    if kind == "all":
        out: list[tuple] = []
        for n in map(fold, rest[0]):
            for m in n[1] if n[0] == "all" else [n]:
                if out and m[0] == out[-1][0] == "text":
                    out[-1] = ("text", out[-1][1] + m[1])
                else:
                    out.append(m)
        return "all", out
    node = (kind, *(fold(x) if isinstance(x, tuple) else x for x in rest))
    known = lambda n: isinstance(n, tuple) and n[0] == "const"
    if kind == "put" and known(node[1]):
        return "text", str(node[1][1])
    if kind == "if" and known(node[1]):
        return node[2] if node[1][1] else node[3]
    if kind == "filter" and known(node[1]):
        return "const", FILTERS[node[2]](node[1][1])
    if kind == "not" and known(node[1]):
        return "const", not node[1][1]
    if kind in OPERATIONS and known(node[1]) and known(node[2]):
        return "const", OPERATIONS[kind](node[1][1], node[2][1])
    return node


def compile_value(node: tuple) -> Callable:
    kind, *rest = node
    if kind == "const":
        return lambda values: rest[0]
    if kind == "name":
        return lambda values: values[rest[0]]
    inner = compile_value(rest[0])
    if kind == "field":
        return lambda values: inner(values)[rest[1]]
    if kind == "filter":
        run = FILTERS[rest[1]]
        return lambda values: run(inner(values))
    if kind == "not":
        return lambda values: not inner(values)
    other, run = compile_value(rest[1]), OPERATIONS[kind]
    return lambda values: run(inner(values), other(values))


def compile_node(node: tuple) -> Callable[[dict], Iterator[tuple[str, bool]]]:
    kind, *rest = node
    if kind == "text":
        return lambda values: iter([(rest[0], False)])
    if kind == "put":
        value = compile_value(rest[0])
        return lambda values: iter([(str(value(values)), False)])
    if kind == "all":
        nodes = [compile_node(n) for n in rest[0]]
        return lambda values: (piece for n in nodes for piece in n(values))
    if kind == "mark":
        body = compile_node(rest[0])
        return lambda values: ((text, True) for text, _ in body(values))
    value = compile_value(rest[1] if kind == "for" else rest[0])
    if kind == "if":
        yes, no = compile_node(rest[1]), compile_node(rest[2])
        return lambda values: (yes if value(values) else no)(values)
    name, body = rest[0], compile_node(rest[2])
    return lambda values: (piece for item in value(values) for piece in body({**values, name: item}))


PARTS = "conv_id long, part long, text string, generated array<struct<start:long,end:long>>"


def format_conversations(turns: DataFrame, template: str = CHAT) -> DataFrame:
    """Render (conv_id, turn, role, text) rows: the parts of each conversation in order, with the spans to learn."""
    Template(template)  # a wrong template fails here, not in a task

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = Template(template).render
        rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
        out, held = [], 0

        def batch() -> pa.RecordBatch:
            columns = [[r[i] for r in out] for i in range(4)]
            spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string(), spans))],
                                              ["conv_id", "part", "text", "generated"])

        for conv, own in itertools.groupby(rows, lambda r: r[0]):
            said = ({"role": role, "text": text} for _, role, text in own)
            part, pieces, spans, at = 0, [], [], 0
            for text, generated in itertools.chain(render({"turns": said}), [(None, False)]):
                if text is None or at > PART:
                    out.append((conv, part, "".join(pieces), spans))
                    held += at
                    part, pieces, spans, at = part + 1, [], [], 0
                    if held > 16 * PART:
                        yield batch()
                        out, held = [], 0
                if text:
                    if generated:
                        spans.append({"start": at, "end": at + len(text)})
                    pieces.append(text)
                    at += len(text)
        if out:
            yield batch()

    blank = lambda c: F.coalesce(F.col(c), F.lit("")).alias(c)
    return (turns.select("conv_id", "turn", blank("role"), blank("text")).repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text").mapInArrow(run, PARTS))


def read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests of each conversation from its parts, which follow each other: turns and learnt text, unescaped."""
    turn = re.compile(r"<turn>(.*?)<text>(.*?)</turn>", re.DOTALL)
    rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    out = []
    for conv, parts in itertools.groupby(rows, lambda r: r[0]):
        turns, loss, n, learnt, total, rest = hashlib.sha256(), hashlib.sha256(), 0, 0, 0, ""
        for _, _, text, spans in parts:
            total += len(text)
            for s in spans:
                said = unescape(text[s["start"]:s["end"]])
                learnt += len(said)
                loss.update(said.encode())
            rest += text
            end = 0
            for m in turn.finditer(rest):
                turns.update(f"{unescape(m[1])}\n{unescape(m[2])}\n".encode())
                n, end = n + 1, m.end()
            rest = rest[end:]
        out.append((conv, n, turns.hexdigest(), learnt, loss.hexdigest(), total))
        if len(out) == 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)], names)
            out = []
    if out:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)], names)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations and report, from the formatted text alone, what they say and what is learnt."""
    return format_conversations(turns).mapInArrow(
        read_back, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
