"""Token counts of texts, remembered by content digest and tokenizer version.

Counting is the slow step, so no content is ever encoded twice: counts are
stored under the digest of the content and of the tokenizer file. A run joins
its texts with the stored counts, encodes one text of each content that has
none yet, and appends those.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.llm.frames import BROADCAST_ROWS, join_hot_keys, stored
from geotally.sources import storage

COUNTS_SCHEMA = "digest binary, n_tokens long"
TEXTS_AT_ONCE = 200
#: Distinct words whose counts a task keeps; then it starts anew.
KEPT_WORDS = 500_000


class TokenizerFile:
    """A tokenizer of the tokenizers (``.json``) or sentencepiece (``.model``) library.

    ``joins_blanks`` tells that it reads each run of white space as one space
    and drops these between words, so texts that differ in nothing else have the
    same tokens, and no token depends on the words around it.
    """

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.content = file.read()
        self.is_json = path.endswith(".json")
        normalizer = (json.loads(self.content)["normalizer"] or {}) if self.is_json else {}
        steps = normalizer.get("normalizers", [normalizer])
        self.joins_blanks = any(s.get("pattern") == {"Regex": "\\s+"} and s.get("content") == " " for s in steps) and self._drops_blanks()
        self.version = hashlib.sha256(self.content).hexdigest()

    def _drops_blanks(self) -> bool:
        from tokenizers import Tokenizer

        return len(Tokenizer.from_str(self.content.decode()).encode(" ", add_special_tokens=False)) == 0

    def normalised(self, text: Column) -> Column:
        """The content whose digest is stored; it has the tokens of ``text``."""
        text = F.coalesce(text, F.lit(""))
        return F.regexp_replace(text, "[ \\t\\r\\n]+", " ") if self.joins_blanks else text

    def counter(self) -> Callable[[list[str]], list[int]]:
        """A function that counts the tokens of normalised texts, without begin, end or padding.

        If white space only parts words, each distinct word is encoded once.
        """
        if not self.is_json:
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_proto=self.content)
            return lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)]
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(self.content.decode())
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def count(texts: list[str]) -> list[int]:
            return [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

        known: dict[str, int] = {}

        def count_by_words(texts: list[str]) -> list[int]:
            if len(known) > KEPT_WORDS:
                known.clear()
            split = [t.split(" ") for t in texts]
            new = list(set().union(*split) - known.keys())
            known.update(zip(new, count(new), strict=True))
            return [sum(map(known.__getitem__, words)) for words in split]

        return count_by_words if self.joins_blanks else count


def stored_counts(spark: SparkSession, cache: str, tokenizer: TokenizerFile) -> DataFrame:
    """``(digest, n_tokens)`` of the contents counted so far, each once.

    Two runs that append at the same time may both store a content.
    """
    folder = f"{cache}/{tokenizer.version}"
    if not storage.exists(spark, folder):
        return spark.createDataFrame([], COUNTS_SCHEMA)
    return spark.read.schema(COUNTS_SCHEMA).parquet(folder).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, tokenizer: TokenizerFile, cache: str, text: str = "text") -> DataFrame:
    """Replace ``text`` by ``n_tokens``, its number of tokens.

    ``cache`` is a folder on shared storage that keeps the counts for later
    runs. Null texts count as empty and have no tokens; repeated rows, rows
    without an id and other columns stay as they are, but for one named
    ``n_tokens``, which is replaced.
    """
    spark = docs.sparkSession
    content = tokenizer.normalised(F.col(f"`{text}`"))
    digest = F.unhex(F.sha2(content, 256)).alias("digest")
    others = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in (text.lower(), "n_tokens")]
    rows = stored(docs.select(F.struct(*others, F.lit(0).alias("_filler")).alias("row"), digest), "text_digests")
    contents = stored(rows.groupBy("digest").agg(F.count(F.lit(1)).alias("rows")), "distinct_digests")

    missing = stored(contents.select("digest").join(stored_counts(spark, cache, tokenizer), "digest", "left_anti"), "missing_digests")
    few = missing.count() <= BROADCAST_ROWS
    texts = docs.select(digest, content.alias("content"))
    if few:  # known texts stay where they are
        texts = texts.join(F.broadcast(missing), "digest", "left_semi")
    texts = texts.dropDuplicates(["digest"])
    if not few:
        texts = texts.join(missing, "digest", "left_semi")
    shared = spark.sparkContext.broadcast(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = shared.value.counter()
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                digests, contents = batch.slice(at, TEXTS_AT_ONCE).columns
                yield pa.RecordBatch.from_arrays([digests, pa.array(count(contents.to_pylist()), pa.int64())], ["digest", "n_tokens"])

    texts.mapInArrow(encode, COUNTS_SCHEMA).write.mode("append").parquet(f"{cache}/{tokenizer.version}")
    counted = join_hot_keys(rows, stored_counts(spark, cache, tokenizer), contents, "digest")
    return counted.select("row.*", "n_tokens").drop("_filler")
