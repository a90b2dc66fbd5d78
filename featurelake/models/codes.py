"""A pipeline stage that codes text columns and keeps its code book, so that a saved model scores raw rows."""

from __future__ import annotations

import os

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelake.operators.features import category_codebook, encode_categories


class CategoryCodes(Transformer, HasInputCols, MLReadable, MLWritable):
    """Adds ``<column>_category`` for each of ``inputCols``; NULL and values that the book lacks get the code of NULL."""

    nullCodes = Param(Params._dummy(), "nullCodes", "code of NULL per input column", TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, inputCols=None, nullCodes=None):
        super().__init__()
        self._set(**self._input_kwargs)
        self.book: DataFrame | None = None

    @classmethod
    def learned(cls, rows: DataFrame, columns: list[str]) -> CategoryCodes:
        """The codes of ``rows``: by descending frequency, NULL last."""
        book = category_codebook(rows, columns)
        sizes = {r["column"]: r["n"] for r in book.where("value is not null").groupBy("column").agg(
            F.count("*").alias("n")).collect()}
        stage = cls(inputCols=columns, nullCodes=[float(sizes.get(c, 0)) for c in columns])
        stage.book = book.select("column", "value", "code")
        return stage

    def _transform(self, dataset: DataFrame) -> DataFrame:
        coded = encode_categories(dataset, self.getInputCols(), self.book)
        return coded.fillna({f"{c}_category": code for c, code in zip(self.getInputCols(), self.getOrDefault("nullCodes"))})

    def write(self) -> MLWriter:
        return _CodesWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _CodesReader()


class _CodesWriter(MLWriter):
    def __init__(self, codes: CategoryCodes):
        super().__init__()
        self.codes = codes

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.codes, path, self.sparkSession)
        self.codes.book.write.parquet(os.path.join(path, "book"))


class _CodesReader(MLReader):
    def load(self, path: str) -> CategoryCodes:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        codes = CategoryCodes()
        codes._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(codes, metadata)
        codes.book = self.sparkSession.read.parquet(os.path.join(path, "book"))
        return codes
