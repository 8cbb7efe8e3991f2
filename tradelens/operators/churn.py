"""Subscriber churn: labels, driver rates, feature encoding, a random forest,
scores, risk bands and retention actions.

The forest is fitted with MLlib on every subscriber and saved beside its
encoding (numeric medians, category levels, feature names).  A saved model is
keyed by a content fingerprint of the subscriber table, so it is reused until
the table is replaced and refitted after.
"""

from __future__ import annotations

import hashlib
import json
import time
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens.functions.numbers import coerce_numeric, trim_space
from tradelens.functions.stats import exact_medians
from tradelens.functions.frames import spread

ID_COLUMN = "customerid"
LABEL_SOURCE = "churn"
UNKNOWN = "Unknown"
TREES, DEPTH, SEED = 100, 8, 42
# Different values of all text columns together, each of which becomes a feature.
MAX_LEVELS = 10_000
HIGH_RISK, MEDIUM_RISK = 0.6, 0.3

# Retention rules in the order they are offered: (column, value compared after
# trimming and lower-casing, action text).
RETENTION_RULES = (
    ("contract", "month-to-month", "Convert to a 1-Year Contract"),
    ("onlinesecurity", "no", "Free Security Trial"),
    ("techsupport", "no", "Priority Support offer"),
)
LOYALTY_CHARGE = 75.0
LOYALTY_ACTION = "Loyalty Bundle Plan"
DEFAULT_ACTION = "Standard loyalty retention check-in call"


def _norm_text(c: str) -> Column:
    return F.lower(trim_space(F.col(c)))


def churn_label(col: str = LABEL_SOURCE) -> Column:
    """1 when the churn text, trimmed and lower-cased, is ``yes``; else 0."""
    return F.when(_norm_text(col) == "yes", F.lit(1)).otherwise(F.lit(0)).cast("long")


def churn_labels(subs: DataFrame) -> DataFrame:
    return subs.select(ID_COLUMN, churn_label().alias("churn_label"))


def churn_base_rate(subs: DataFrame) -> DataFrame:
    agg = subs.agg(F.count(F.lit(1)).alias("n"), F.sum(churn_label()).alias("churned"))
    rate = F.when(F.col("n") > 0, F.col("churned") * 100.0 / F.col("n")).otherwise(F.lit(0.0))
    return agg.select(F.col("n").cast("long").alias("total_customers"), rate.alias("base_churn_rate"))


def churn_drivers(subs: DataFrame) -> DataFrame:
    """Month-to-month versus one-year churn rates, their ratio, and the share
    of churners with neither online security nor tech support."""
    label = churn_label()
    contract = _norm_text("contract")
    unprotected = (_norm_text("onlinesecurity") == "no") & (_norm_text("techsupport") == "no")
    agg = subs.agg(
        F.count_if(contract == "month-to-month").alias("m2m"),
        F.count_if((contract == "month-to-month") & (label == 1)).alias("m2m_churn"),
        F.count_if(contract == "one year").alias("one"),
        F.count_if((contract == "one year") & (label == 1)).alias("one_churn"),
        F.count_if(label == 1).alias("churners"),
        F.count_if((label == 1) & F.coalesce(unprotected, F.lit(False))).alias("unprotected"),
    )

    def pct(num: str, den: str) -> Column:
        return F.try_divide(F.col(num) * 100.0, F.col(den).cast("double"))

    return agg.select(
        pct("m2m_churn", "m2m").alias("m2m_churn_rate"),
        pct("one_churn", "one").alias("one_year_churn_rate"),
        F.try_divide(pct("m2m_churn", "m2m"), pct("one_churn", "one")).alias("rate_ratio"),
        pct("unprotected", "churners").alias("unprotected_share"),
    )


def total_charges(col: str = "totalcharges") -> Column:
    """Text total charges as a number; blanks and failures are 0.0."""
    return coerce_numeric(col, 0.0)


def subscriber_charges_clean(subs: DataFrame) -> DataFrame:
    return subs.select(ID_COLUMN, F.col("totalcharges").alias("totalcharges_raw"),
                       total_charges().alias("totalcharges"))


# --- encoding ----------------------------------------------------------------

@dataclass
class Encoding:
    """What scoring needs to rebuild the training features."""

    numeric: list[str]
    medians: dict[str, float | None]
    categorical: list[str]
    levels: dict[str, list[str]]

    @property
    def features(self) -> list[str]:
        return list(self.numeric) + [f"{c}_{v}" for c in self.categorical for v in self.levels[c][1:]]

    def to_json(self) -> str:
        return json.dumps(self.__dict__, sort_keys=True)

    @staticmethod
    def from_json(text: str) -> "Encoding":
        return Encoding(**json.loads(text))


def _prepared(subs: DataFrame) -> DataFrame:
    if "totalcharges" in subs.columns and isinstance(subs.schema["totalcharges"].dataType, T.StringType):
        subs = subs.withColumn("totalcharges", total_charges())
    return subs


def fit_encoding(subs: DataFrame) -> Encoding:
    """Medians of the numeric columns and sorted levels of every other column
    (except id and label), from one median job and one distinct-levels job.

    Columns with more than about ``MAX_LEVELS`` different values together are an
    error: free text or another id is no category, and should be dropped first.
    """
    subs = _prepared(subs)
    numeric = [c for c in subs.columns if c not in (ID_COLUMN, LABEL_SOURCE)
               and isinstance(subs.schema[c].dataType, T.NumericType)]
    categorical = [c for c in subs.columns if c not in (ID_COLUMN, LABEL_SOURCE) and c not in numeric]
    medians = exact_medians(subs, numeric)
    levels: dict[str, list[str]] = {c: [] for c in categorical}
    if categorical:
        sizes = subs.agg(*[F.approx_count_distinct(F.col(c).cast("string")).alias(c) for c in categorical]).first()
        if sum(sizes) > MAX_LEVELS:
            widest = max(categorical, key=lambda c: sizes[c])
            raise ValueError(f"the text columns have about {sum(sizes)} different values, {sizes[widest]} of them in {widest!r}; "
                             f"at most {MAX_LEVELS} can become features")
        pairs = F.array(*[F.struct(F.lit(c).alias("col"), F.coalesce(F.col(c).cast("string"), F.lit(UNKNOWN))
                                   .alias("level")) for c in categorical])
        distinct = subs.select(F.inline(pairs)).distinct()
        for r in distinct.collect():
            levels[r["col"]].append(r["level"])
        levels = {c: sorted(v) for c, v in levels.items()}
    return Encoding(numeric, medians, categorical, levels)


def encoded_columns(enc: Encoding) -> list[tuple[str, Column]]:
    """Name and value of each feature: median-filled numbers and 0/1
    indicators; a level not seen in training sets all of its column's
    indicators to 0.  Names may differ only in case."""
    cols = []
    for c in enc.numeric:
        fill = enc.medians.get(c)
        value = F.col(c).cast("double")
        cols.append((c, F.coalesce(value, F.lit(fill)) if fill is not None else value))
    for c in enc.categorical:
        v = F.coalesce(F.col(c).cast("string"), F.lit(UNKNOWN))
        cols += [(f"{c}_{level}", F.when(v == level, F.lit(1.0)).otherwise(F.lit(0.0))) for level in enc.levels[c][1:]]
    return cols


def encode(subs: DataFrame, enc: Encoding, keep=()) -> DataFrame:
    """The encoded features as a wide table, after the columns of ``keep``."""
    return _prepared(subs).select(*keep, *[value.alias(name) for name, value in encoded_columns(enc)])


def churn_feature_encoding(subs: DataFrame, enc: Encoding | None = None) -> DataFrame:
    """Long form: one row per subscriber and encoded feature."""
    enc = enc or fit_encoding(subs)
    entries = F.array(*[F.struct(F.lit(name).alias("feature"), value.cast("double").alias("value"))
                        for name, value in encoded_columns(enc)])
    return _prepared(subs).select(ID_COLUMN, F.inline(entries))


def _vectors(subs: DataFrame, enc: Encoding, keep) -> DataFrame:
    wide = encode(subs, enc, keep=keep)
    renamed = wide.toDF(*list(keep), *[f"f{i}" for i in range(len(enc.features))])
    assembler = VectorAssembler(inputCols=[f"f{i}" for i in range(len(enc.features))], outputCol="features",
                                handleInvalid="keep")
    return assembler.transform(renamed).select(*keep, "features")


# --- model ---------------------------------------------------------------------

@dataclass
class ChurnModel:
    forest: RandomForestClassificationModel
    encoding: Encoding
    rows: int
    positive_rate: float
    path: str | None = None


def table_fingerprint(df: DataFrame) -> str:
    """Identity of a table's current contents.

    A table read from files is identified without reading its columns: the text
    of its canonicalised plan (stable across sessions; it tells filtered views
    apart) and the path, length and modification time of the files that its rows
    come from (a replaced table has new files).  Other tables fall back to a
    content hash.  Either is an order-independent sum of row hashes.
    """
    try:
        rows = df.select(F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").alias("h"))
        kind = hashlib.sha256(df._jdf.queryExecution().analyzed().canonicalized().toString().encode()).hexdigest()[:16]
    except AnalysisException:  # the rows don't come straight from files
        rows, kind = df.select(F.xxhash64(*df.columns).alias("h")), "rows"
    row = rows.agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("h").cast("decimal(38,0)")).alias("h")).first()
    return f"{kind}-{row['n']:x}-{int(row['h'] or 0) & ((1 << 128) - 1):x}"


def train_churn_model(subs: DataFrame, trees: int = TREES, depth: int = DEPTH, seed: int = SEED) -> ChurnModel:
    """Fit the forest on every subscriber (Gini, bootstrap, sqrt features per split)."""
    enc = fit_encoding(subs)
    data = _vectors(subs.withColumn("churn_label", churn_label()), enc, ["churn_label"])
    data = spread(data).cache()
    stats = data.agg(F.count(F.lit(1)).alias("n"), F.avg("churn_label").alias("p")).first()
    if stats["n"] == 0 or stats["p"] in (0.0, 1.0):
        data.unpersist()
        raise ValueError("churn labels must contain both classes to fit a model")
    # With cached node ids, a pass needn't walk every row down every tree again.
    forest = RandomForestClassifier(
        labelCol="churn_label", featuresCol="features", numTrees=trees, maxDepth=depth, impurity="gini",
        featureSubsetStrategy="sqrt", bootstrap=True, subsamplingRate=1.0, seed=seed,
        maxMemoryInMB=1024, cacheNodeIds=True,
    ).fit(data)
    data.unpersist()
    # A copy carries the trees but not the training summary, which ties the
    # fitted model to the session and stops it from being shipped to tasks.
    return ChurnModel(forest.copy(), enc, int(stats["n"]), float(stats["p"]))


def save_churn_model(spark: SparkSession, model: ChurnModel, path: str) -> None:
    """Write the forest, then its encoding; the encoding marks a complete save."""
    model.forest.write().save(f"{path}/forest")
    meta = {"encoding": model.encoding.to_json(), "rows": model.rows, "positive_rate": model.positive_rate}
    spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.text(f"{path}/encoding")
    model.path = path


_LOADED: dict[str, ChurnModel] = {}


def load_churn_model(spark: SparkSession, path: str) -> ChurnModel:
    """Load a saved model; a saved folder never changes, so loads are memoised
    per process by path."""
    if path not in _LOADED:
        meta = json.loads(spark.read.text(f"{path}/encoding").first()[0])
        forest = RandomForestClassificationModel.load(f"{path}/forest")
        _LOADED[path] = ChurnModel(forest, Encoding.from_json(meta["encoding"]), meta["rows"],
                                   meta["positive_rate"], path)
    return _LOADED[path]


def _read_log(spark: SparkSession, path: str) -> DataFrame | None:
    from tradelens.session import path_exists

    return spark.read.parquet(path) if path_exists(spark, path) else None


def invalidate_churn_models(spark: SparkSession, model_root: str) -> None:
    """Mark every model saved so far as stale (the subscriber table was replaced)."""
    spark.createDataFrame([(int(time.time() * 1000),)], "invalidated_ms long").coalesce(1).write.mode(
        "append").parquet(f"{model_root}/invalidations")


def fit_or_load(spark: SparkSession, subs: DataFrame, model_root: str, version: str | None = None) -> ChurnModel:
    """The saved model for this exact subscriber table, fitting and saving a
    new one when the table changed or saved models were invalidated.

    ``version`` names the table's contents where a version log knows them (see
    ``tradelens.sources.store``); otherwise its files tell.
    Saved models are listed in an append-only log of (fingerprint, path, time);
    each fit writes a new folder, so no saved model is ever overwritten.
    """
    fingerprint = version or table_fingerprint(subs)
    log = _read_log(spark, f"{model_root}/log")
    inval = _read_log(spark, f"{model_root}/invalidations")
    stale_before = inval.agg(F.max("invalidated_ms")).first()[0] if inval is not None else None
    if log is not None:
        cond = F.col("fingerprint") == fingerprint
        if stale_before is not None:
            cond = cond & (F.col("saved_ms") > stale_before)
        found = log.where(cond).orderBy(F.col("saved_ms").desc()).first()
        if found is not None:
            return load_churn_model(spark, found["path"])
    model = train_churn_model(subs)
    path = f"{model_root}/models/{uuid.uuid4().hex}"
    save_churn_model(spark, model, path)
    spark.createDataFrame([(fingerprint, path, int(time.time() * 1000))],
                          "fingerprint string, path string, saved_ms long").coalesce(1).write.mode(
        "append").parquet(f"{model_root}/log")
    _LOADED[path] = model
    return model


def score_churn(model: ChurnModel, subs: DataFrame, keep=()) -> DataFrame:
    """Every subscriber with ``churn_probability`` (mean class-1 vote share),
    after the id and the columns of ``keep``."""
    vectors = _vectors(spread(subs), model.encoding, [ID_COLUMN, *keep])
    scored = model.forest.transform(vectors)
    return scored.select(ID_COLUMN, *keep, vector_to_array("probability")[1].alias("churn_probability"))


def held_out_scores(subs: DataFrame, folds: int = 5) -> DataFrame:
    """Each subscriber's label, and its score by a model that hasn't seen it.

    Subscribers are split into parts by a hash of their id; each part is scored
    by a model whose encoding and forest were fitted on the other parts.
    """
    subs = subs.withColumn("_label", churn_label())
    part = F.pmod(F.xxhash64(ID_COLUMN), F.lit(folds))
    scored = None
    for k in range(folds):
        model = train_churn_model(subs.where(part != k).drop("_label"))
        own = score_churn(model, subs.where(part == k), keep=["_label"])
        scored = own if scored is None else scored.unionByName(own)
    return scored.withColumnRenamed("_label", "churn_label")


def churn_model_evaluation(scored: DataFrame) -> DataFrame:
    """Subscribers, churners, real and predicted churn rate in percent per risk
    level and for all, and the area under the ROC curve for all.

    ``scored`` comes from ``held_out_scores`` and is read twice, so it should be
    a stored table.  A level without subscribers has counts of 0 and null rates.
    """
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="churn_probability", labelCol="churn_label", numBins=0)
    auc = evaluator.evaluate(scored.select("churn_probability", F.col("churn_label").cast("double")))
    levels = F.explode(F.array(risk_level(F.col("churn_probability")), F.lit("All"))).alias("risk_level")
    found = scored.select(levels, "churn_label", "churn_probability").groupBy("risk_level").agg(
        F.count("*").alias("n"), F.sum("churn_label").alias("left"), F.avg("churn_probability").alias("mean"))
    rows = scored.sparkSession.createDataFrame([("High", None), ("Medium", None), ("Low", None), ("All", auc)], "risk_level string, auc double")
    return rows.join(found, "risk_level", "left").select(
        "risk_level", F.coalesce("n", F.lit(0)).cast("long").alias("subscribers"), F.coalesce("left", F.lit(0)).cast("long").alias("churners"),
        (F.col("left") * 100.0 / F.col("n")).alias("churn_rate"), (F.col("mean") * 100.0).alias("predicted_rate"), "auc")


def churn_model_summary(model: ChurnModel) -> DataFrame:
    spark = SparkSession.getActiveSession()
    return spark.createDataFrame(
        [(model.forest.getNumTrees, model.forest.getOrDefault("maxDepth"), model.rows,
          len(model.encoding.features), model.positive_rate)],
        "trees long, max_depth long, rows long, features long, positive_rate double")


def churn_feature_importance(model: ChurnModel, k: int = 8) -> DataFrame:
    """The k encoded features with the largest mean impurity decrease."""
    spark = SparkSession.getActiveSession()
    imp = model.forest.featureImportances.toArray()
    pairs = sorted(zip(model.encoding.features, (float(x) for x in imp)), key=lambda p: (-p[1], p[0]))[:k]
    return spark.createDataFrame([(i + 1, f, v) for i, (f, v) in enumerate(pairs)],
                                 "rank long, feature string, importance double")


# --- risk and actions ----------------------------------------------------------

def risk_level(p: Column) -> Column:
    """High above 0.6, Medium above 0.3, else Low (strict bounds)."""
    return F.when(p > HIGH_RISK, F.lit("High")).when(p > MEDIUM_RISK, F.lit("Medium")).otherwise(F.lit("Low"))


def churn_risk_levels(scored: DataFrame) -> DataFrame:
    return scored.select(ID_COLUMN, "churn_probability", risk_level(F.col("churn_probability")).alias("risk_level"))


def high_risk_customers(subs: DataFrame, scored: DataFrame, k: int = 15) -> DataFrame:
    """The k subscribers with the highest churn probability (ties by id), churned ones included."""
    order = [F.col("churn_probability").desc(), F.col(ID_COLUMN).asc()]
    top = scored.orderBy(*order).limit(k)
    top = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("long"))
    details = subs.select(ID_COLUMN, "gender", "tenure", "contract", "monthlycharges",
                          total_charges().alias("total_charges"), "internetservice")
    return top.join(details, ID_COLUMN).select(
        "rank", F.col(ID_COLUMN).alias("customer_id"), "gender", "tenure", "contract",
        F.col("monthlycharges").alias("monthly_charges"), "total_charges",
        F.col("internetservice").alias("internet_service"), "churn_probability")


def _action_list(subs: DataFrame) -> Column:
    matched = []
    for col, value, action in RETENTION_RULES:
        if col in subs.columns:
            matched.append(F.when(_norm_text(col) == value, F.lit(action)))
    if "monthlycharges" in subs.columns:
        matched.append(F.when(F.col("monthlycharges") > LOYALTY_CHARGE, F.lit(LOYALTY_ACTION)))
    found = F.array_compact(F.array(*matched)) if matched else F.array().cast("array<string>")
    return F.when(F.size(found) > 0, found).otherwise(F.array(F.lit(DEFAULT_ACTION)))


def retention_actions(subs: DataFrame) -> DataFrame:
    """One row per subscriber and matching retention action, in rule order."""
    listed = subs.select(ID_COLUMN, F.posexplode(_action_list(subs)).alias("pos", "action"))
    return listed.select(ID_COLUMN, (F.col("pos") + 1).cast("long").alias("action_no"), "action")


def customer_risk_profile(subs: DataFrame, scored: DataFrame, ids=None) -> DataFrame:
    """Account details, probability, risk level and the ordered action list per
    subscriber; ``ids`` restricts the output (unknown ids give no row)."""
    base = subs
    if ids is not None:
        base = base.where(F.col(ID_COLUMN).isin(list(ids)))
    profile = base.select(
        F.col(ID_COLUMN).alias("customer_id"), "gender", F.col("seniorcitizen").alias("senior_citizen"),
        "partner", "dependents", F.col("tenure").alias("tenure_months"),
        F.col("phoneservice").alias("phone_service"), F.col("internetservice").alias("internet_service"),
        "contract", F.col("monthlycharges").alias("monthly_charges"), total_charges().alias("total_charges"),
        _action_list(subs).alias("actions"))
    probs = scored.select(F.col(ID_COLUMN).alias("customer_id"), "churn_probability")
    joined = profile.join(probs, "customer_id")
    return joined.select(
        "customer_id", "gender", "senior_citizen", "partner", "dependents", "tenure_months", "phone_service",
        "internet_service", "contract", "monthly_charges", "total_charges", "churn_probability",
        risk_level(F.col("churn_probability")).alias("risk_level"), "actions")


def churn_insights(subs: DataFrame, model: ChurnModel, scored: DataFrame) -> DataFrame:
    """Sections ``summary``, ``importance`` (top 8) and ``high_risk`` (top 15)
    as ``section, rank, item, value``."""
    base = churn_base_rate(subs)
    summary = base.select(F.lit("summary").alias("section"), F.inline(F.array(
        F.struct(F.lit(1).cast("long").alias("rank"), F.lit("total_customers").alias("item"),
                 F.col("total_customers").cast("double").alias("value")),
        F.struct(F.lit(2).cast("long").alias("rank"), F.lit("base_churn_rate").alias("item"),
                 F.col("base_churn_rate").alias("value")))))
    importance = churn_feature_importance(model).select(
        F.lit("importance").alias("section"), "rank", F.col("feature").alias("item"),
        F.col("importance").alias("value"))
    order = [F.col("churn_probability").desc(), F.col(ID_COLUMN).asc()]
    top = scored.orderBy(*order).limit(15)
    risky = top.select(F.lit("high_risk").alias("section"),
                       F.row_number().over(Window.orderBy(*order)).cast("long").alias("rank"),
                       F.col(ID_COLUMN).alias("item"), F.col("churn_probability").alias("value"))
    return summary.unionByName(importance).unionByName(risky)


# Reference SQL (DuckDB dialect) over the raw ``subscribers`` table.

_LABEL_SQL = "CASE WHEN lower(regexp_replace(churn, '^\\s+|\\s+$', '', 'g')) = 'yes' THEN 1 ELSE 0 END"
_NORM = "lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'))"

CHURN_LABELS_SQL = f"SELECT customerid, CAST({_LABEL_SQL} AS BIGINT) AS churn_label FROM subscribers"

CHURN_BASE_RATE_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS total_customers,
       CASE WHEN count(*) > 0 THEN sum({_LABEL_SQL}) * 100.0 / count(*) ELSE 0.0 END AS base_churn_rate
FROM subscribers
"""

CHURN_DRIVERS_SQL = f"""
WITH s AS (SELECT {_NORM.format(c='contract')} AS contract, {_LABEL_SQL} AS label,
                  {_NORM.format(c='onlinesecurity')} = 'no' AND {_NORM.format(c='techsupport')} = 'no' AS unprotected
           FROM subscribers),
r AS (SELECT count(*) FILTER (WHERE label = 1 AND contract = 'month-to-month') * 100.0
             / nullif(count(*) FILTER (WHERE contract = 'month-to-month'), 0) AS m2m_churn_rate,
             count(*) FILTER (WHERE label = 1 AND contract = 'one year') * 100.0
             / nullif(count(*) FILTER (WHERE contract = 'one year'), 0) AS one_year_churn_rate,
             count(*) FILTER (WHERE label = 1 AND coalesce(unprotected, false)) * 100.0
             / nullif(count(*) FILTER (WHERE label = 1), 0) AS unprotected_share
      FROM s)
SELECT m2m_churn_rate, one_year_churn_rate, m2m_churn_rate / nullif(one_year_churn_rate, 0) AS rate_ratio,
       unprotected_share FROM r
"""

SUBSCRIBER_CHARGES_CLEAN_SQL = """
SELECT customerid, totalcharges AS totalcharges_raw,
       coalesce(CASE WHEN regexp_matches(regexp_replace(totalcharges, '^\\s+|\\s+$', '', 'g'),
                '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$')
                THEN TRY_CAST(regexp_replace(totalcharges, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END, 0.0) AS totalcharges
FROM subscribers
"""

RETENTION_ACTIONS_SQL = f"""
WITH a AS (
  SELECT customerid, list_filter([
      CASE WHEN {_NORM.format(c='contract')} = 'month-to-month' THEN 'Convert to a 1-Year Contract' END,
      CASE WHEN {_NORM.format(c='onlinesecurity')} = 'no' THEN 'Free Security Trial' END,
      CASE WHEN {_NORM.format(c='techsupport')} = 'no' THEN 'Priority Support offer' END,
      CASE WHEN monthlycharges > 75 THEN 'Loyalty Bundle Plan' END], lambda x: x IS NOT NULL) AS actions
  FROM subscribers),
b AS (SELECT customerid, CASE WHEN len(actions) = 0 THEN ['Standard loyalty retention check-in call']
                              ELSE actions END AS actions FROM a)
SELECT customerid, CAST(generate_subscripts(actions, 1) AS BIGINT) AS action_no, unnest(actions) AS action FROM b
"""

# Columns of the subscriber table encoded as categories (every column except
# the id, the label and the numeric ones), for the reference SQL below.
_CATEGORICAL_SQL_COLUMNS = ("gender", "partner", "dependents", "phoneservice", "multiplelines", "internetservice",
                            "onlinesecurity", "techsupport", "contract", "paperlessbilling", "paymentmethod")


def _encoding_sql() -> str:
    cats = ", ".join(f"coalesce({c}, 'Unknown') AS {c}" for c in _CATEGORICAL_SQL_COLUMNS)
    names = ", ".join(_CATEGORICAL_SQL_COLUMNS)
    charges = SUBSCRIBER_CHARGES_CLEAN_SQL.replace("SELECT customerid, totalcharges AS totalcharges_raw,",
                                                   "SELECT customerid,")
    return f"""
WITH s AS (SELECT x.customerid, CAST(seniorcitizen AS DOUBLE) AS seniorcitizen, CAST(tenure AS DOUBLE) AS tenure,
                  CAST(monthlycharges AS DOUBLE) AS monthlycharges, ch.totalcharges, {cats}
           FROM subscribers x JOIN ({charges}) ch ON x.customerid = ch.customerid),
num AS (SELECT customerid, 'seniorcitizen' AS feature, seniorcitizen AS value FROM s
        UNION ALL SELECT customerid, 'tenure', tenure FROM s
        UNION ALL SELECT customerid, 'monthlycharges', monthlycharges FROM s
        UNION ALL SELECT customerid, 'totalcharges', totalcharges FROM s),
med AS (SELECT feature, median(value) AS m FROM num GROUP BY feature),
cat AS (UNPIVOT (SELECT customerid, {names} FROM s) ON {names} INTO NAME col VALUE val),
lv AS (SELECT col, val AS level, row_number() OVER (PARTITION BY col ORDER BY val) AS r
       FROM (SELECT DISTINCT col, val FROM cat))
SELECT num.customerid, num.feature, coalesce(num.value, med.m) AS value FROM num JOIN med ON num.feature = med.feature
UNION ALL
SELECT cat.customerid, lv.col || '_' || lv.level, CASE WHEN cat.val = lv.level THEN 1.0 ELSE 0.0 END
FROM cat JOIN lv ON cat.col = lv.col AND lv.r > 1
"""


# Reference SQL (DuckDB dialect) over the raw ``subscribers`` table.
CHURN_FEATURE_ENCODING_SQL = _encoding_sql()
