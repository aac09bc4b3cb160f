"""Scoring stages that keep what they learned from the history.

Saved together in one pipeline, they score an upload without reading the history:
:class:`RiskLabeller` ranks the upload's customers against the history's, and
:class:`ScorecardEncoder` turns values into the history's weights of evidence.
"""

from __future__ import annotations

import json
import os
from dataclasses import asdict

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable, DefaultParamsWriter, MLReadable, MLWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.functions import recode_pricing
from creditlens.operators import rfms, woe
from creditlens.operators.models import model_input
from creditlens.operators.ordered import exact_quantiles
from creditlens.session import materialize
from creditlens.sources.breaks import VariableBins
from creditlens.sources.uploads import file_transactions


class _PopulationWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.population.write.parquet(os.path.join(path, "population"))


class _PopulationReader(DefaultParamsReader):
    def load(self, path: str) -> RiskLabellerModel:
        model = super().load(path)
        model.population = self.sparkSession.read.parquet(os.path.join(path, "population"))
        return model


class RiskLabellerModel(Model, MLReadable, MLWritable):
    """Adds the measures, score and label of each line's customer within its file.

    The measures are taken as of the column ``as_of``, ranks against
    ``population`` (how many customers of the history had each value), and the
    label against the history's median score. So a line's score does not depend
    on the other customers of its file.
    """

    threshold = Param(Params._dummy(), "threshold", "score above which a customer is high risk", TypeConverters.toFloat)

    def __init__(self, population: DataFrame | None = None, labels: DataFrame | None = None) -> None:
        super().__init__()
        self.population, self.labels = population, labels

    def write(self) -> _PopulationWriter:
        return _PopulationWriter(self)

    @classmethod
    def read(cls) -> _PopulationReader:
        return _PopulationReader(cls)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        received = dataset.groupBy("file_id").agg(F.max("as_of").alias("as_of"))
        measures = materialize(rfms.rfms(file_transactions(dataset.drop("as_of")), groups=["file_id"], as_of=received).withColumn(
            "Stability", F.round("Stability", rfms.STABILITY_DECIMALS)), "upload_measures")
        scores = rfms.frozen_risk_scores(measures, self.population, groups=["file_id"])
        threshold = dataset.sparkSession.createDataFrame([(self.getOrDefault(self.threshold),)], "quantile double")
        labels = rfms.label_above(measures.join(scores, ["file_id", "CustomerId"], "left"), threshold)
        return dataset.join(labels, ["file_id", "CustomerId"])


class RiskLabeller(Estimator):
    """Labels the customers of a history and remembers how they were ranked.

    The fitted model also has their ``labels``, which are not saved with it.
    """

    def _fit(self, dataset: DataFrame) -> RiskLabellerModel:
        labels = materialize(rfms.customer_labels(dataset), "history_labels")
        threshold = exact_quantiles(labels, "RiskScore", [0.5]).first()
        if threshold is None:
            raise ValueError("cannot label customers: none has a transaction with a start time")
        model = RiskLabellerModel(materialize(rfms.rank_distribution(labels), "rank_distribution"), labels)
        return model._set(threshold=threshold["quantile"])


class ScorecardEncoderModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Adds the weight of evidence of each binned variable and readies the model's features."""

    bins = Param(Params._dummy(), "bins", "bins of each variable, as JSON", TypeConverters.toString)
    weights = Param(Params._dummy(), "weights", "weight of evidence of each variable's bins, as JSON", TypeConverters.toString)
    features = Param(Params._dummy(), "features", "columns that the model reads", TypeConverters.toListString)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        bins = [VariableBins(**b) for b in json.loads(self.getOrDefault(self.bins))]
        lines = dataset.withColumn("PricingStrategy", recode_pricing("PricingStrategy"))
        return model_input(woe.woe_apply(lines, bins, json.loads(self.getOrDefault(self.weights)), keep=lines.columns), self.getOrDefault(self.features))


class ScorecardEncoder(Estimator):
    """Counts the weights of evidence of given bins on labelled transactions, pricing already recoded."""

    def __init__(self, bins: list[VariableBins], features: list[str]) -> None:
        super().__init__()
        self.bins, self.features = bins, features

    def _fit(self, dataset: DataFrame) -> ScorecardEncoderModel:
        weights = woe.woe_lookup(woe.woe_table(dataset, self.bins))
        return ScorecardEncoderModel()._set(bins=json.dumps([asdict(b) for b in self.bins]), weights=json.dumps(weights), features=self.features)
