"""Finds credentials in text: fixed patterns, and literals assigned to sensitive names."""

from __future__ import annotations

import re
from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Kinds in the order that breaks ties between spans with one start.
KINDS = ["assign", "access", "hex", "lexed"]
SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
_ASSIGN_HINTS = ("passw", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")

#: What a target name says about its value. These count wherever they stand in a name ...
NAME_SCORES = {
    "password": 0.6, "passwd": 0.6, "passphrase": 0.6, "secret": 0.6, "credential": 0.5, "apikey": 0.6, "api_key": 0.6,
    "private_key": 0.6, "access_key": 0.6,
}
#: ... and these as words of their own only: a tokenizer or an authority is no secret.
WORD_SCORES = {"pwd": 0.5, "token": 0.5, "auth": 0.3}
_NAME_HINTS = (*NAME_SCORES, *WORD_SCORES, "api-key", "private-key", "access-key", "privatekey", "accesskey")
#: A literal is reported from this score on.
LEAST_SCORE = 0.8

#: The parts of source and configuration text. Each takes what it has matched, so a text is passed over once.
_PART = re.compile(
    r"""(?P<escape>\\.)|(?P<long>\"{3}|'{3})|(?P<string>"(?:[^"\\\n]++|\\.)*+"|(?<!\w)'(?:[^'\\\n]++|\\.)*+')"""
    r"""|(?P<line>\n)|(?P<compare>[=!]=+)|(?P<assign>=>|:=|=)|(?P<colon>:)|(?P<name>[A-Za-z_$][\w$.-]*+)"""
    r"""|(?P<open>[<\[({])|(?P<close>[>\])}])|(?P<stop>[,;])|(?P<mark>[?!])|(?P<other>\S)"""
)
_BLANKS = re.compile(r"[ \t]*+")
#: A value without quotes, as in YAML, INI and shell.
_BARE = re.compile(r"""[^\s"',;\#()\[\]{}]++""")
#: A YAML value that starts on the next line.
_BLOCK = re.compile(r"[|>][+-]?[ \t]*+\n[ \t]++(\S++)")
_NAME = re.compile(r"[A-Za-z_][\w.-]*+\Z")
_PLACEHOLDER = re.compile(r"(?i)\A(?:[x*.\-_]+|change.?me.*|example.*|your.*|none|null|true|false|<.*>|\$\{?.*)\Z")


def _name_score(name: str) -> float:
    name = re.sub(r"(?<=[a-z])(?=[A-Z])", "_", name).lower()
    name = re.sub(r"[^a-z0-9]+", "_", name)
    words = {word.removesuffix("s") for word in name.split("_")}
    scores = [score for part, score in NAME_SCORES.items() if part in name]
    return max(scores + [score for word, score in WORD_SCORES.items() if word in words], default=0.0)


def _value_score(value: str) -> float:
    """How much a literal looks like a credential rather than a word or a placeholder."""
    if len(value) < 8 or " " in value or _PLACEHOLDER.match(value):
        return 0.0
    kinds = sum(bool(re.search(kind, value)) for kind in ("[a-z]", "[A-Z]", "[0-9]", r"[^\w\s]"))
    return 0.1 * kinds + 0.1 * (len(set(value)) >= 8)


class AssignmentLexer:
    """Reads a text once and notes which literals and which other names each name is given.

    Knows quoted strings with escapes, triple quotes, bare and block values, values put
    together with ``+``, keys in quotes or brackets, and declarations with a type, such as
    ``password: str | None = "..."``.
    """

    def __init__(self, text: str):
        self.text = text
        self.literals: dict[str, list[tuple[int, int]]] = defaultdict(list)
        self.aliases: dict[str, list[str]] = defaultdict(list)
        self.unclosed: set[str] = set()
        self._read()

    def _read(self) -> None:
        at, name, declared, depth = 0, None, None, 0
        while part := _PART.search(self.text, at):
            kind, at = part.lastgroup, part.end()
            if kind == "name":
                name = part.group()
            elif kind == "string":
                name = part.group()[1:-1] if _NAME.match(part.group()[1:-1]) else None
            elif kind == "long":
                at, name = self._long_string(part.start())[1], None
            elif kind in ("assign", "colon"):
                target = name
                if kind == "assign" and declared:  # what followed the colon was a type
                    target = declared
                    self.literals[target].pop()
                declared = None
                if target:
                    before = len(self.literals[target])
                    at = self._values(target, at)
                    if kind == "colon" and len(self.literals[target]) > before:
                        start, end = self.literals[target][-1]
                        declared, depth = target, self.text.count("<", start, end) - self.text.count(">", start, end)
                name = None
            elif kind in ("open", "close"):
                depth += 1 if kind == "open" else -1
            elif kind == "line" or kind == "stop" and depth <= 0:
                name = declared = None
            elif kind != "mark":
                name = None

    def _long_string(self, start: int) -> tuple[tuple[int, int] | None, int]:
        """The stripped inside of a triple-quoted string, if it ends, and where to go on."""
        quotes = self.text[start : start + 3]
        end = -1 if quotes in self.unclosed else self.text.find(quotes, start + 3)
        if end < 0:
            self.unclosed.add(quotes)
            return None, start + 3
        inside = self.text[start + 3 : end]
        first = start + 3 + len(inside) - len(inside.lstrip())
        return (first, first + len(inside.strip())), end + 3

    def _values(self, target: str, at: int) -> int:
        """Notes the values from ``at`` on that ``target`` is given, and returns where they end."""
        while True:
            at = _BLANKS.match(self.text, at).end()
            part = _PART.match(self.text, at)
            if part and part.lastgroup == "long":
                span, at = self._long_string(at)
            elif part and part.lastgroup == "string":
                span, at = (part.start() + 1, part.end() - 1), part.end()
            elif block := _BLOCK.match(self.text, at):
                span, at = block.span(1), block.end()
            elif bare := _BARE.match(self.text, at):
                start, at = bare.span()
                if self.text[at - 1] == "=" and self.text[at : at + 1] in ('"', "'"):
                    at -= 1  # a type right before its assignment
                span = (start, at)
                if _NAME.match(self.text[start:at]):
                    self.aliases[target].append(self.text[start:at])
            else:
                return at
            if span:
                self.literals[target].append(span)
            following = _BLANKS.match(self.text, at).end()
            if self.text[following : following + 1] != "+":
                return at
            at = following + 1


def assigned_literals(text: str) -> list[tuple[int, int, float]]:
    """Literals that reach a sensitive name, directly or through other names: (start, end, score).

    ``KEY = "..."`` followed by ``password = KEY`` scores the literal of ``KEY`` by
    the name ``password``.
    """
    lexer = AssignmentLexer(text)
    literals, aliases = lexer.literals, lexer.aliases
    names = {name: _name_score(name) for name in literals}
    waiting = [name for name, score in names.items() if score]
    while waiting:  # a name takes the best score of the names that it is assigned to
        name = waiting.pop()
        for source in aliases.get(name, ()):
            if source in literals and names[source] < names[name]:
                names[source] = names[name]
                waiting.append(source)
    scored = (
        (start, end, round(names[name] + value, 2))
        for name, spans in literals.items()
        if names[name]
        for start, end in spans
        if text[start:end] not in literals and (value := _value_score(text[start:end]))
    )
    return sorted({x for x in scored if x[2] >= LEAST_SCORE})


def secret_spans(text: str | None) -> list[tuple[str, int, int, float]]:
    """All spans of a text as (kind, start, end, score), in code points, by start and then kind."""
    if not text:
        return []
    found, lowered = [], text.lower()
    if any(hint in lowered for hint in _ASSIGN_HINTS):
        found += [("assign", *m.span(), 1.0) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [("access", *m.span(), 1.0) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span(), 1.0) for m in _HEX.finditer(text)]
    if any(hint in lowered for hint in _NAME_HINTS):
        found += [("lexed", *x) for x in assigned_literals(text)]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


def _spans(texts: pd.Series) -> pd.Series:
    return pd.Series([[dict(zip(("kind", "start", "end", "score"), x)) for x in secret_spans(t)] for t in texts])


def scan_secrets(documents: DataFrame) -> DataFrame:
    """Adds ``secrets``, the spans found in each whole ``text``, to every row.

    Kinds: ``assign`` (a credential word and a value of 12 or more characters),
    ``access`` (access key ids), ``hex`` (runs of 16 or more hex digits), and
    ``lexed`` (literals that score high by the sensitive name they are assigned to).
    Null and empty texts have no spans. A text is read once, however long its lines are. Rows are independent: repeated rows and null
    ids stay as they are. A column named ``secrets`` is replaced.
    """
    return documents.withColumn("secrets", F.pandas_udf(_spans, SPANS)("text"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: counts of the pattern kinds, a digest of their spans, and all spans as text."""
    found = scan_secrets(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] != "lexed")), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )
