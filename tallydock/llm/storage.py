"""Persist fitted models and indexes for later jobs as plain Parquet tables under a root directory.

A newly built index or n-gram model reads from scratch tables, which last only as long as the job that created them.
Saving publishes all of a model's tables in one commit. A root holds one model of each kind, and saving another
replaces it as the current version. Loading a kind that was never saved raises ``FileNotFoundError``. Tasks read
index and n-gram model shards directly from storage, so these are written one shard per file, and their root must
be accessible from Python workers.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallydock.llm.batches import repartition_by_shard, to_matrix
from tallydock.llm.byte_gru import GruDirection, Network
from tallydock.llm.centroid_graph import CentroidGraph
from tallydock.llm.language import LanguageModel
from tallydock.llm.neighbours import VectorIndex
from tallydock.llm.ngram_model import NgramModel, ModelStats
from tallydock.llm.rule_ensemble import Condition, RuleEnsemble
from tallydock.sinks.store import TableStore

_INDEX_SCHEMA = "dimensions int, longest double, shard_size bigint, pruning_ratio double, is_split boolean"
_NGRAM_MODEL_SCHEMA = "shards int, size_bytes bigint, totals struct<order int, novelty double, tokens bigint, vocabulary bigint>"
_LANGUAGE_MODEL_SCHEMA = "languages array<string>, parameters array<struct<shape array<int>, weights array<float>>>"
_QUALITY_RULES_SCHEMA = """intercept double,
    rules array<struct<conditions array<struct<statistic string, above boolean, threshold double>>, weight double>>"""


def save_index(spark: SparkSession, index: VectorIndex, root: str) -> None:
    """Save the postings, the centroid and graph links of each list and sublist, and the calibrated pruning ratio."""
    settings = (
        index.dimensions,
        index.longest,
        index.shard_size,
        index.pruning_ratio,
        index.sublists is not None,
    )
    with TableStore(spark, root).commit("vector_index") as txn:
        txn.replace(
            "vector_index", _create_single_row_df(spark, settings, _INDEX_SCHEMA)
        )
        txn.replace(
            "postings",
            (
                repartition_by_shard(index.postings, index.layout.shards)
                if index.graph
                else index.postings
            ),
        )
        if index.sublists is not None:
            txn.replace(
                "sublists",
                index.sublists.repartition(
                    min(index.layout.lists, index.layout.shards), "list"
                ),
            )
        if index.graph is not None:
            graph = CentroidGraph(*index.graph.value)
            sizes = np.diff(index.offsets)
            list_columns = {
                "list": range(len(sizes)),
                "centroid": list(graph.centroids),
                "links": list(graph.links),
            }
            txn.replace(
                "posting_lists",
                spark.createDataFrame(pa.table({**list_columns, "size": sizes})),
            )


def load_index(spark: SparkSession, root: str) -> VectorIndex:
    """Load an index saved by `save_index`. Only the first-level centroids and their links are read into memory."""
    store = TableStore(spark, root)
    settings = store.read("vector_index").first().asDict()
    postings_df = store.read("postings")
    if not settings["dimensions"]:
        return VectorIndex(postings_df)
    posting_lists = store.read("posting_lists").toArrow().sort_by("list")
    graph = CentroidGraph(
        to_matrix(posting_lists["centroid"]), to_matrix(posting_lists["links"])
    )
    offsets = np.cumsum([0, *posting_lists["size"].to_pylist()])
    settings["sublists"] = store.read("sublists") if settings.pop("is_split") else None
    return VectorIndex(
        postings_df,
        spark.sparkContext.broadcast(graph.arrays),
        offsets=offsets,
        **settings
    )


def save_ngram_model(spark: SparkSession, model: NgramModel, root: str) -> None:
    """Save the model's filter, one row per shard, along with its summary statistics."""
    with TableStore(spark, root).commit("ngram_model") as txn:
        txn.replace(
            "ngram_model",
            _create_single_row_df(
                spark,
                (model.shards, model.size_bytes, model.totals),
                _NGRAM_MODEL_SCHEMA,
            ),
        )
        txn.replace("ngram_shards", repartition_by_shard(model.table, model.shards))


def load_ngram_model(spark: SparkSession, root: str) -> NgramModel:
    """Load a model saved by `save_ngram_model`, without reading its shards into memory."""
    store = TableStore(spark, root)
    num_shards, size_bytes, stats = store.read("ngram_model").first()
    return NgramModel(
        store.read("ngram_shards"), num_shards, size_bytes, ModelStats(*stats)
    )


def save_language_model(spark: SparkSession, model: LanguageModel, root: str) -> None:
    """Save the language labels and network weights."""
    arrays = model.network.parameters if model.network else []
    parameters = [(array.shape, array.ravel().tolist()) for array in arrays]
    with TableStore(spark, root).commit("languages") as txn:
        txn.replace(
            "languages",
            _create_single_row_df(
                spark, (model.languages, parameters), _LANGUAGE_MODEL_SCHEMA
            ),
        )


def load_language_model(spark: SparkSession, root: str) -> LanguageModel:
    """Load a model saved by `save_language_model`."""
    languages, parameters = TableStore(spark, root).read("languages").first()
    arrays = [
        np.array(weights, np.float32).reshape(shape) for shape, weights in parameters
    ]
    network = (
        Network(GruDirection(*arrays[:2]), GruDirection(*arrays[2:4]), *arrays[4:])
        if arrays
        else None
    )
    return LanguageModel(tuple(languages), network)


def save_quality_rules(spark: SparkSession, rules: RuleEnsemble, root: str) -> None:
    """Save the quality rules and their weights."""
    with TableStore(spark, root).commit("quality_rules") as txn:
        txn.replace(
            "quality_rules",
            _create_single_row_df(
                spark,
                (rules.intercept, list(rules.weights.items())),
                _QUALITY_RULES_SCHEMA,
            ),
        )


def load_quality_rules(spark: SparkSession, root: str) -> RuleEnsemble:
    """Load rules saved by `save_quality_rules`."""
    intercept, rules = TableStore(spark, root).read("quality_rules").first()
    return RuleEnsemble(
        intercept,
        {
            tuple(map(Condition._make, conditions)): weight
            for conditions, weight in rules
        },
    )


def _create_single_row_df(
    spark: SparkSession, values: tuple, schema_ddl: str
) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, values))], to_arrow_schema(schema))
    )
