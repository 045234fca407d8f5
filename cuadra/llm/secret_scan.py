"""Secrets in texts, with a random forest that sorts out harmless look-alikes.

Any long run of letters and digits can be a key, a checksum or an identifier. The forest
tells them apart by length, by how characters follow each other, by how much of the run is
dictionary words, by the path of the text and by the words next to the run. It learns from
findings that people have labelled.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

#: Labelled findings, in expectation, that a forest is grown from.
LEARNED_FINDINGS = 50_000
TREES, DEPTH = 30, 8
#: Characters kept on each side of a finding.
NEAR = 48

_RUN = re.compile(r"[A-Za-z0-9+/_=-]{16,}").finditer
_DIGIT = re.compile(r"\d").search
_WORD = re.compile(r"[a-z]+").findall
#: Words common in names, paths and placeholders.
DICTIONARY = frozenset("""
about access account action admin after alpha application archive asset author backup base before beta branch build cache
central change changeme class client cloud code commit common company config connect container content control count create
current custom data database date default delete demo deploy design detail develop device digest direct document domain
download driver dummy email enable engine error event example export extra file filter final first folder format from
function general global group handler hash header hello here home host html image import index info input install internal
item java json label language last layer level library light line linux list local location login long main manager master
memory message method mobile model module month name network number object office online open option order output package
page parent party password path phone placeholder plan platform policy post private process product profile project public
query read record release remote report request resource result root sample save schema script search section secure select
server service session setting share simple site size source staging start state static status storage store string style
support system table target task team template test text that theme this time title token tool total track type union
update upload user value version video view virtual visit week window with word work world year your
""".split())
#: Neighbouring words that speak for a secret, an identifier, or a placeholder.
NEIGHBOURS = (
    frozenset("token secret password passwd pwd key apikey auth authorization bearer credential credentials private".split()),
    frozenset("commit sha sha1 sha256 md5 checksum digest hash etag uuid guid revision build version id integrity".split()),
    frozenset("example sample dummy placeholder your changeme fake test xxx".split()),
)
#: Parts of a path that hold examples, or generated lists of checksums.
PATHS = (frozenset("test tests fixture fixtures example examples sample samples doc docs spec".split()),
         frozenset("lock sum vendor node modules dist manifest changelog".split()))
FINDING = "doc_id long, path string, first_char int, found string, before string, after string"


def features(found: str, before: str, after: str, path: str) -> list[float]:
    """What the forest sees of a finding."""
    size = len(found)
    kinds = ["d" if c.isdigit() else "u" if c.isupper() else "l" if c.islower() else "s" for c in found]
    steps = Counter(zip(kinds, kinds[1:]))
    letters = found.lower()
    covered = bytearray(size)
    for i in range(size):
        for n in range(min(12, size - i), 3, -1):
            if letters[i:i + n] in DICTIONARY:
                covered[i:i + n] = b"\1" * n
                break
    entropy = -sum(n / size * math.log2(n / size) for n in Counter(found).values())
    near = set(_WORD(before.lower())[-4:] + _WORD(after.lower())[:2])
    places = set(_WORD(path.lower()))
    return [float(x) for x in (
        size, entropy, *(kinds.count(k) / size for k in "dul"), *(steps[a, b] / size for a in "dul" for b in "dul"),
        sum(a == b for a, b in zip(found, found[1:])) / size, all(c in "0123456789abcdefABCDEF" for c in found),
        found.count("-"), sum(covered) / size, *(len(near & words) for words in NEIGHBOURS),
        before.rstrip("\"' ").endswith(("=", ":")), before.endswith(("\"", "'")),
        *(len(places & parts) for parts in PATHS), path.count("/"))]


def find(docs: DataFrame) -> DataFrame:
    """Runs in ``docs`` (``doc_id``, ``path``, ``text``) that may be secrets, one row each.

    A run has 16 or more letters, digits and signs of base64, with a digit among them. Whole
    texts are searched; a NULL text has no runs, a NULL path counts as empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, path, text in zip(batch["doc_id"].to_pylist(), batch["path"].to_pylist(), batch["text"]):
                text = text.as_py() or ""
                out += [(doc_id, path or "", m.start(), m[0], text[max(0, m.start() - NEAR):m.start()], text[m.end():m.end() + NEAR])
                        for m in _RUN(text) if _DIGIT(m[0])]
            if out:
                kinds = (pa.int64(), pa.string(), pa.int32(), pa.string(), pa.string(), pa.string())
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names=[c.split()[0] for c in FINDING.split(", ")])

    return docs.select("doc_id", "path", "text").mapInArrow(run, FINDING)


def _with_features(findings: DataFrame) -> DataFrame:
    names = findings.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch[c].to_pylist() for c in ("found", "before", "after", "path")))
            values = [features(f or "", b or "", a or "", p or "") for f, b, a, p in rows]
            yield pa.record_batch([*batch.columns, pa.array(values, pa.list_(pa.float64()))], names=[*names, "_features"])

    schema = StructType([*findings.schema, StructField("_features", ArrayType(DoubleType()))])
    return findings.mapInArrow(run, schema).withColumn("_features", array_to_vector("_features"))


def fit(labelled: DataFrame, seed: int = 1) -> RandomForestClassificationModel | None:
    """Grow a forest from findings with a ``secret`` column (true, false; NULL is left out).

    Uses about ``LEARNED_FINDINGS`` rows, drawn by a hash. None if one label has no rows.
    """
    labelled = labelled.where("secret is not null")
    counts = {r.secret: r["count"] for r in labelled.groupBy("secret").count().collect()}
    if len(counts) < 2:
        return None
    scale = 1 << 40
    share = min(scale, scale * LEARNED_FINDINGS // sum(counts.values()))
    sample = labelled.where(F.pmod(F.xxhash64("doc_id", "first_char"), F.lit(scale)) < share)
    rows = _with_features(sample).select("_features", F.col("secret").cast("double").alias("_label"))
    forest = RandomForestClassifier(featuresCol="_features", labelCol="_label", numTrees=TREES, maxDepth=DEPTH, seed=seed)
    return forest.fit(rows)


def classify(findings: DataFrame, forest: RandomForestClassificationModel | None) -> DataFrame:
    """``findings`` with the ``probability`` of being a secret; 1 for all without a forest."""
    if forest is None:
        return findings.withColumn("probability", F.lit(1.0))
    names = [c for c in findings.columns if c != "probability"]
    rows = forest.transform(_with_features(findings.select(names)).select(F.struct(*names).alias("_row"), "_features"))
    return rows.select("_row.*", vector_to_array("probability")[1].alias("probability"))
