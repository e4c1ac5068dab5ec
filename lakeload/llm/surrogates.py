"""Replace personal data by surrogates of the same kind, gender, script and format.

Every kind of value is numbered, and a secret key turns the numbers into each other one to one.
So the same person or address gets the same surrogate in every document, different ones never
share a surrogate, and none keeps its own value, without any table of what was replaced.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.llm.names import GIVEN_NAMES, NAME_WORD, people
from lakeload.llm.stored import table

#: Letters that replace each other, so that words stay in their script and can be pronounced.
LETTERS = ["aeiou", "bcdfghjklmnpqrstvwxyz", "àáâäèéêëìíîïòóôöùúûü", "çñćčďđğłńňřśşšťźżž", "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "0123456789"]
_CLASS = {c: letters for letters in LETTERS for c in letters}
_NAMES = {name.lower(): tuple(names.lower().split()) for names in GIVEN_NAMES.values() for name in names.split()}
PATTERNS = {
    "email": re.compile(r"(?<![\w.+-])[\w.+-]{1,64}@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"),
    "ip": re.compile(r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)"),
    "card": re.compile(r"(?<![\d-])[3-6]\d{3}(?:([ -]?)\d{4}(?:\1\d{4}){2}|[ -]?\d{6}[ -]?\d{5})(?![\d-])"),
    "phone": re.compile(r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)|(?<![\w+])\+\d{1,3}(?:[ .-]?\d{2,4}){3,4}(?!\d)"),
}
_NEEDS = {"email": re.compile("@"), "ip": re.compile(r"\d\.\d"), "card": re.compile(r"\d{4}"), "phone": re.compile(r"\d{3}")}


class Surrogates:
    def __init__(self, key: bytes):
        self._key = key
        self.replace = lru_cache(maxsize=100_000)(self._replace)

    def _mask(self, value: int, turn: int, kind: str, bits: int) -> int:
        digest = hashlib.blake2b(f"{kind}:{turn}:{value}".encode(), key=self._key, digest_size=max(1, min(64, (bits + 7) // 8))).digest()
        return int.from_bytes(digest * (bits // 512 + 1)) & ((1 << bits) - 1)

    def _shuffle(self, value: int, size: int, kind: str, back: bool = False) -> int:
        """A keyed permutation of ``range(size)``: Feistel rounds, repeated until inside the range."""
        half = max(1, ((size - 1).bit_length() + 1) // 2)
        while True:
            left, right = value >> half, value & ((1 << half) - 1)
            for turn in reversed(range(6)) if back else range(6):
                if back:
                    left, right = right ^ self._mask(left, turn, kind, half), left
                else:
                    left, right = right, left ^ self._mask(right, turn, kind, half)
            value = left << half | right
            if value < size:
                return value

    def another(self, value: int, size: int, kind: str) -> int:
        """One to one within ``range(size)``, and never ``value`` itself unless it is alone."""
        return self._shuffle((self._shuffle(value, size, kind, back=True) + 1) % size, size, kind)

    def spelling(self, text: str, kind: str) -> str:
        """Letters and digits of the same classes in the same places; case and all else as it was."""
        classes = [_CLASS.get(c.lower(), "") for c in text]
        value, size = 0, 1
        for c, letters in zip(text.lower(), classes):
            if letters:
                value, size = value * len(letters) + letters.index(c), size * len(letters)
        form = "".join(letters[0] if letters else c for c, letters in zip(text.lower(), classes))
        value, out = self.another(value, size, f"{kind}/{form if kind != 'phone' else size}"), []
        for c, letters in zip(reversed(text), reversed(classes)):
            if letters:
                value, place = divmod(value, len(letters))
                c = letters[place].upper() if c.isupper() else letters[place]
            out.append(c)
        return "".join(reversed(out))

    def _replace(self, kind: str, text: str) -> str:
        if kind == "email":
            name, _, domain = text.rpartition("@")
            site, _, top = domain.rpartition(".")
            return f"{self.spelling(name, kind)}@{self.spelling(site, 'site')}.{top}"
        if kind == "ip":
            value = int.from_bytes(bytes(map(int, text.split("."))))
            return ".".join(map(str, self.another(value, 1 << 32, kind).to_bytes(4)))
        if kind == "phone":
            country = re.match(r"\+\d{1,3}(?=[ .(-])|", text)[0]
            return country + self.spelling(text[len(country):], kind)
        if kind == "card":
            return self._card(text)
        return NAME_WORD.sub(lambda m: self._name(m[0]), text)

    def _name(self, word: str) -> str:
        """Word by word, so that a part of a name has the same surrogate as within the whole."""
        names = _NAMES.get(word.lower())
        if names:
            name = names[self.another(names.index(word.lower()), len(names), names[0])]
            return name.upper() if word.isupper() else name.title()
        new = self.spelling(word, "name")
        while new.lower() in _NAMES:  # those are the surrogates of listed names
            new = self.spelling(new, "name")
        return new

    def _card(self, text: str) -> str:
        """Another number of the same issuer with a right check digit."""
        digits = re.sub(r"\D", "", text)
        value, size = int(digits[1:]), 10 ** (len(digits) - 1)
        while True:
            value = self.another(value, size, f"card/{digits[0]}")
            found = digits[0] + str(value).zfill(len(digits) - 1)
            if _checks(found):
                break
        left = iter(found)
        return "".join(next(left) if c.isdigit() else c for c in text)


def _checks(digits: str) -> bool:
    """Whether the last digit of a card number is the one that the others call for."""
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def entities(text: str) -> list[tuple[int, int, str]]:
    """``start, end, kind`` of the personal data in a text; where two overlap, the first stays.

    Digits in the form of a card number count as one only if their check digit is right.
    """
    found = [(m.start(), -m.end(), k, kind) for k, (kind, p) in enumerate(PATTERNS.items()) if _NEEDS[kind].search(text) for m in p.finditer(text)
             if kind != "card" or _checks(re.sub(r"\D", "", m[0]))]
    found = sorted(found + [(start, -end, len(PATTERNS), "name") for start, end in people(text)])
    out: list[tuple[int, int, str]] = []
    for start, end, _, kind in found:
        if not out or start >= out[-1][1]:
            out.append((start, -end, kind))
    return out


def replace_personal_data(docs: DataFrame, key: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, text, entities`` for every row: the text with surrogates, and what was replaced.

    ``entities`` lists ``kind, start, end`` in code points of the original text and the
    ``surrogate``. The original values are not given out. A null text stays null, and texts without
    personal data stay as they are. Rows with equal or null ids keep their own row.
    """
    fields = {"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "surrogate": pa.string()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        surrogates = Surrogates(key)
        for batch in batches:
            texts, lists = [], []
            for text in batch.column(1).to_pylist():
                parts, at, found = [], 0, []
                for start, end, kind in entities(text) if text else []:
                    new = surrogates.replace(kind, text[start:end])
                    parts += [text[at:start], new]
                    at = end
                    found.append({"kind": kind, "start": start, "end": end, "surrogate": new})
                texts.append("".join([*parts, text[at:]]) if found else text)
                lists.append(found)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), pa.array(lists, pa.list_(pa.struct(list(fields.items()))))],
                                             ["id", "text", "entities"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "id long, text string, entities array<struct<kind:string,start:long,end:long,surrogate:string>>").withColumnRenamed("id", id_col)


def documents_with_surrogates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with their personal data replaced.

    The key is taken from the setting ``spark.lakeload.surrogateKey``; the default only suits
    trials, since whoever knows the key can undo the replacement.
    """
    key = spark.conf.get("spark.lakeload.surrogateKey", "trial key").encode()
    return replace_personal_data(table(spark, tables_dir, "documents"), hashlib.blake2b(key, digest_size=32).digest())
