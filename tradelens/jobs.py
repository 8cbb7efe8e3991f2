"""Runnable jobs: each takes a session and the folder holding the raw tables
and returns the job's result DataFrame (lazy unless the job must fit a model
or write tables).

The raw tables are Parquet datasets named ``order_lines``, ``shoppers``,
``subscribers``, ``store_weeks``, ``ad_campaigns``, ``product_reviews``,
``chat_questions``, ``uploads``, ``polarity_lexicon`` and ``stop_words``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from tradelens.operators import campaigns as campaign_ops
from tradelens.operators import churn as churn_ops
from tradelens.operators import forecasting as fc
from tradelens.operators import questions as question_ops
from tradelens.operators import catalog as catalog_ops
from tradelens.operators import sales as sales_ops
from tradelens.operators import sales_history
from tradelens.operators import segmentation as seg_ops
from tradelens.operators import sentiment as sentiment_ops
from tradelens.operators import similarity as sim_ops
from tradelens.plans import (dashboard, forecast_report, insights, marketing, profiles, reports,
                             segmentation_report, sentiment_report)
from tradelens.session import new_run_folder, workspace
from tradelens.sources import ingest, store
from tradelens.sources import tables as t
from tradelens.sources import uploads as upload_ops
from tradelens.streaming import questions as question_stream
from tradelens.streaming import uploads as upload_stream
from tradelens.streaming.sources import state_folder, stream_table


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return t.read_table(spark, root, name)


# --- sales -----------------------------------------------------------------

def sales_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Headline sales figures over all order lines."""
    return sales_ops.sales_kpis(_read(spark, root, t.ORDER_LINES))


def sales_by_region(spark: SparkSession, root: str) -> DataFrame:
    return sales_ops.sales_by_region(_read(spark, root, t.ORDER_LINES))


def sales_by_category(spark: SparkSession, root: str) -> DataFrame:
    return sales_ops.sales_by_category(_read(spark, root, t.ORDER_LINES))


def sales_by_subcategory(spark: SparkSession, root: str) -> DataFrame:
    return sales_ops.sales_by_subcategory(_read(spark, root, t.ORDER_LINES))


def loss_making_subcategories(spark: SparkSession, root: str) -> DataFrame:
    return sales_ops.loss_making_subcategories(_read(spark, root, t.ORDER_LINES))


def seasonal_allocation(spark: SparkSession, root: str) -> DataFrame:
    return sales_ops.seasonal_allocation(_read(spark, root, t.ORDER_LINES))


def best_subcategory(spark: SparkSession, root: str) -> DataFrame:
    return sales_ops.best_subcategory(_read(spark, root, t.ORDER_LINES))


def least_profitable_region(spark: SparkSession, root: str) -> DataFrame:
    return sales_ops.least_profitable_region(_read(spark, root, t.ORDER_LINES))


def sales_dashboard(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.sales_dashboard(_read(spark, root, t.ORDER_LINES))


def monthly_sales_trend(spark: SparkSession, root: str) -> DataFrame:
    return sales_history.monthly_sales_trend(_read(spark, root, t.ORDER_LINES))


def sales_change_drivers(spark: SparkSession, root: str) -> DataFrame:
    return sales_history.sales_change_drivers(_read(spark, root, t.ORDER_LINES))


def bought_together(spark: SparkSession, root: str) -> DataFrame:
    return sales_history.bought_together(_read(spark, root, t.ORDER_LINES))


# --- campaigns ---------------------------------------------------------------

def campaign_cost_clean(spark: SparkSession, root: str) -> DataFrame:
    return campaign_ops.campaign_cost_clean(_read(spark, root, t.AD_CAMPAIGNS))


def campaign_ctr(spark: SparkSession, root: str) -> DataFrame:
    return campaign_ops.campaign_ctr(_read(spark, root, t.AD_CAMPAIGNS))


def channel_performance(spark: SparkSession, root: str) -> DataFrame:
    return campaign_ops.channel_performance(_read(spark, root, t.AD_CAMPAIGNS))


def campaign_totals(spark: SparkSession, root: str) -> DataFrame:
    return campaign_ops.campaign_totals(_read(spark, root, t.AD_CAMPAIGNS))


def top_campaigns(spark: SparkSession, root: str) -> DataFrame:
    return campaign_ops.top_campaigns(_read(spark, root, t.AD_CAMPAIGNS))


def bottom_campaigns(spark: SparkSession, root: str) -> DataFrame:
    return campaign_ops.bottom_campaigns(_read(spark, root, t.AD_CAMPAIGNS))


def best_worst_channel(spark: SparkSession, root: str) -> DataFrame:
    return campaign_ops.best_worst_channel(_read(spark, root, t.AD_CAMPAIGNS))


def budget_recommendations(spark: SparkSession, root: str) -> DataFrame:
    return campaign_ops.budget_recommendations(_read(spark, root, t.AD_CAMPAIGNS))


def placeholder_roi(spark: SparkSession, root: str) -> DataFrame:
    return campaign_ops.placeholder_roi(_read(spark, root, t.AD_CAMPAIGNS))


def marketing_analysis(spark: SparkSession, root: str) -> DataFrame:
    return marketing.marketing_analysis(_read(spark, root, t.AD_CAMPAIGNS))


# --- product catalog and recommendations -------------------------------------

def _catalog(spark: SparkSession, root: str, last: str = "img_link") -> DataFrame:
    return catalog_ops.catalog(_read(spark, root, t.PRODUCT_REVIEWS), last)


def product_catalog_clean(spark: SparkSession, root: str) -> DataFrame:
    return catalog_ops.product_catalog_clean(_read(spark, root, t.PRODUCT_REVIEWS))


def product_catalog_dedup(spark: SparkSession, root: str) -> DataFrame:
    return catalog_ops.product_catalog_dedup(_read(spark, root, t.PRODUCT_REVIEWS))


def top_rated_products(spark: SparkSession, root: str) -> DataFrame:
    return catalog_ops.top_rated_products(_catalog(spark, root))


def most_rated_product(spark: SparkSession, root: str) -> DataFrame:
    return catalog_ops.most_rated_product(_catalog(spark, root, "rating_count"))


def product_search(spark: SparkSession, root: str, query: str = "cable", limit: int = 10) -> DataFrame:
    return catalog_ops.search_products(_catalog(spark, root), query, limit)


def product_terms(spark: SparkSession, root: str) -> DataFrame:
    return sim_ops.product_terms(_catalog(spark, root, "about_product"), t.stop_words(spark, root, "terms"))


def _weights(spark: SparkSession, root: str, cat: DataFrame, keep_index: bool = False,
             read_again: bool = False) -> DataFrame:
    terms = sim_ops.product_terms(cat, t.stop_words(spark, root, "terms"))
    return sim_ops.tfidf_weights(terms, cat.count(), keep_index=keep_index, read_again=read_again)


def tfidf_weights(spark: SparkSession, root: str) -> DataFrame:
    return _weights(spark, root, _catalog(spark, root, "about_product"))


def product_recommendations(spark: SparkSession, root: str, product_id: str | None = None,
                            k: int = 5) -> DataFrame:
    """Five most similar products to ``product_id`` (default: the most-rated product)."""
    cat = _catalog(spark, root).cache()
    target = product_id if product_id is not None else catalog_ops.most_rated_product(cat).select(
        F.col("product_id").alias("target_id"))
    return sim_ops.product_recommendations(cat, _weights(spark, root, cat, read_again=True), target, k)


def similar_products_batch(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    cat = _catalog(spark, root, "about_product").cache()
    return sim_ops.similar_products_batch(cat, _weights(spark, root, cat, keep_index=True), k)


# --- review sentiment --------------------------------------------------------

def _labeled(spark: SparkSession, root: str) -> DataFrame:
    selected = sentiment_ops.review_selection(_read(spark, root, t.PRODUCT_REVIEWS))
    return sentiment_ops.label_reviews(selected, _read(spark, root, t.POLARITY_LEXICON))


def review_selection(spark: SparkSession, root: str) -> DataFrame:
    return sentiment_ops.review_selection(_read(spark, root, t.PRODUCT_REVIEWS))


def review_polarity(spark: SparkSession, root: str) -> DataFrame:
    selected = sentiment_ops.review_selection(_read(spark, root, t.PRODUCT_REVIEWS))
    return sentiment_ops.review_polarity(selected, _read(spark, root, t.POLARITY_LEXICON))


def sentiment_labels(spark: SparkSession, root: str) -> DataFrame:
    return sentiment_ops.sentiment_labels(_labeled(spark, root))


def sentiment_distribution(spark: SparkSession, root: str) -> DataFrame:
    return sentiment_ops.sentiment_distribution(_labeled(spark, root))


def sentiment_keywords(spark: SparkSession, root: str) -> DataFrame:
    return sentiment_ops.sentiment_keywords(_labeled(spark, root), t.stop_words(spark, root, "keywords"))


def category_sentiment(spark: SparkSession, root: str) -> DataFrame:
    return sentiment_ops.category_sentiment(_labeled(spark, root))


def complaints_feed(spark: SparkSession, root: str) -> DataFrame:
    return sentiment_ops.complaints_feed(_labeled(spark, root))


def review_sentiment_full(spark: SparkSession, root: str) -> DataFrame:
    return sentiment_ops.review_sentiment_full(_read(spark, root, t.PRODUCT_REVIEWS),
                                               _read(spark, root, t.POLARITY_LEXICON))


def sentiment_analysis(spark: SparkSession, root: str) -> DataFrame:
    return sentiment_report.sentiment_analysis(_read(spark, root, t.PRODUCT_REVIEWS),
                                               _read(spark, root, t.POLARITY_LEXICON),
                                               t.stop_words(spark, root, "keywords"))


# --- churn -----------------------------------------------------------------------

def _subscribers(spark: SparkSession, root: str) -> DataFrame:
    return _read(spark, root, t.SUBSCRIBERS)


def _model_root(spark: SparkSession) -> str:
    return f"{workspace(spark)}/churn_models"


def churn_model(spark: SparkSession, root: str) -> churn_ops.ChurnModel:
    """The churn forest for the current subscriber table, reused while the
    table is unchanged and refitted after it is replaced."""
    return churn_ops.fit_or_load(spark, _subscribers(spark, root), _model_root(spark))


def churn_labels(spark: SparkSession, root: str) -> DataFrame:
    return churn_ops.churn_labels(_subscribers(spark, root))


def churn_base_rate(spark: SparkSession, root: str) -> DataFrame:
    return churn_ops.churn_base_rate(_subscribers(spark, root))


def churn_drivers(spark: SparkSession, root: str) -> DataFrame:
    return churn_ops.churn_drivers(_subscribers(spark, root))


def subscriber_charges_clean(spark: SparkSession, root: str) -> DataFrame:
    return churn_ops.subscriber_charges_clean(_subscribers(spark, root))


def churn_feature_encoding(spark: SparkSession, root: str) -> DataFrame:
    return churn_ops.churn_feature_encoding(_subscribers(spark, root))


def churn_model_train(spark: SparkSession, root: str) -> DataFrame:
    return churn_ops.churn_model_summary(churn_model(spark, root))


def churn_scores(spark: SparkSession, root: str) -> DataFrame:
    return churn_ops.score_churn(churn_model(spark, root), _subscribers(spark, root))


def churn_feature_importance(spark: SparkSession, root: str) -> DataFrame:
    return churn_ops.churn_feature_importance(churn_model(spark, root))


def churn_insights(spark: SparkSession, root: str) -> DataFrame:
    subs = _subscribers(spark, root)
    model = churn_model(spark, root)
    return churn_ops.churn_insights(subs, model, churn_ops.score_churn(model, subs))


def churn_model_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """How well the churn model predicts subscribers that it hasn't seen; their
    scores are written to a new folder."""
    path = new_run_folder(spark, "churn_evaluation")
    churn_ops.held_out_scores(_subscribers(spark, root)).write.parquet(path)
    return churn_ops.churn_model_evaluation(spark.read.parquet(path))


def retention_actions(spark: SparkSession, root: str) -> DataFrame:
    return churn_ops.retention_actions(_subscribers(spark, root))


def churn_risk_levels(spark: SparkSession, root: str) -> DataFrame:
    """Risk bands of the model's churn probabilities."""
    return churn_ops.churn_risk_levels(churn_scores(spark, root))


def high_risk_customers(spark: SparkSession, root: str, k: int = 15) -> DataFrame:
    """The k subscribers the model scores as most likely to leave."""
    return churn_ops.high_risk_customers(_subscribers(spark, root), churn_scores(spark, root), k)


def customer_risk_profile(spark: SparkSession, root: str, ids=None) -> DataFrame:
    """Model-scored risk profiles for all subscribers (or only ``ids``)."""
    return churn_ops.customer_risk_profile(_subscribers(spark, root), churn_scores(spark, root), ids)


# --- weekly sales forecasting ------------------------------------------------------

def _store_weeks(spark: SparkSession, root: str) -> DataFrame:
    return _read(spark, root, t.STORE_WEEKS)


def store_dates_parsed(spark: SparkSession, root: str) -> DataFrame:
    return fc.store_dates_parsed(_store_weeks(spark, root))


def sales_series(spark: SparkSession, root: str) -> DataFrame:
    return fc.sales_series(_store_weeks(spark, root))


def friday_alignment(spark: SparkSession, root: str) -> DataFrame:
    return fc.friday_alignment(fc.sales_series(_store_weeks(spark, root)))


def trend_forecast(spark: SparkSession, root: str) -> DataFrame:
    forecast = fc.trend_forecast(fc.sales_series(_store_weeks(spark, root)))
    return forecast.withColumn("is_forecast", F.lit(True))


def forecast_timeline(spark: SparkSession, root: str) -> DataFrame:
    series = fc.sales_series(_store_weeks(spark, root))
    return fc.forecast_timeline(series, fc.trend_forecast(series))


def forecast_insights(spark: SparkSession, root: str) -> DataFrame:
    series = fc.sales_series(_store_weeks(spark, root))
    return fc.forecast_insights(series, fc.trend_forecast(series))


def store_trend_forecasts(spark: SparkSession, root: str) -> DataFrame:
    return fc.trend_forecast(fc.sales_series(_store_weeks(spark, root), keys=["store"]), keys=["store"])


def store_arima_forecasts(spark: SparkSession, root: str) -> DataFrame:
    return fc.arima_forecast(fc.sales_series(_store_weeks(spark, root), keys=["store"]), keys=["store"])


def forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    return fc.forecast_backtest(_store_weeks(spark, root))


def store_forecast_insights(spark: SparkSession, root: str) -> DataFrame:
    series = fc.sales_series(_store_weeks(spark, root), keys=["store"])
    eligible = series.where(F.col("eligible"))
    return fc.forecast_insights(eligible, fc.trend_forecast(series, keys=["store"]), keys=["store"])


def sales_forecast(spark: SparkSession, root: str) -> DataFrame:
    """History and ARIMA forecast; its insights are written to a new report folder."""
    return forecast_report.sales_forecast(_store_weeks(spark, root),
                                          insights_path=new_run_folder(spark, "forecast_insights"))


# --- customer segmentation -----------------------------------------------------------

def _shoppers(spark: SparkSession, root: str) -> DataFrame:
    return _read(spark, root, t.SHOPPERS)


def shopper_income_imputed(spark: SparkSession, root: str) -> DataFrame:
    return seg_ops.shopper_income_imputed(_shoppers(spark, root))


def income_median_approx(spark: SparkSession, root: str) -> DataFrame:
    return seg_ops.income_median_approx(_shoppers(spark, root))


def customer_features(spark: SparkSession, root: str) -> DataFrame:
    return seg_ops.customer_features(_shoppers(spark, root))


def standardized_features(spark: SparkSession, root: str) -> DataFrame:
    features = seg_ops.customer_features(_shoppers(spark, root)).cache()
    return seg_ops.standardize(features, seg_ops.fit_scaling(features))


def shopper_clusters(spark: SparkSession, root: str) -> DataFrame:
    run = segmentation_report.run_segmentation(_shoppers(spark, root))
    return seg_ops.assign(run.scaled, run.model)


def shopper_pca(spark: SparkSession, root: str) -> DataFrame:
    features = seg_ops.customer_features(_shoppers(spark, root)).cache()
    scaled = seg_ops.standardize(features, seg_ops.fit_scaling(features)).cache()
    return seg_ops.project_pca(scaled, seg_ops.pca_components(scaled))


def segment_names(spark: SparkSession, root: str) -> DataFrame:
    """Names of the fitted k-means clusters."""
    return seg_ops.segment_names(segmentation_report.run_segmentation(_shoppers(spark, root)).clustered())


def segment_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Profiles of the fitted k-means clusters."""
    return seg_ops.segment_profiles(segmentation_report.run_segmentation(_shoppers(spark, root)).clustered())


def segment_sample_points(spark: SparkSession, root: str) -> DataFrame:
    return segmentation_report.run_segmentation(_shoppers(spark, root)).sample_points()


def customer_segmentation(spark: SparkSession, root: str) -> DataFrame:
    """Segment profiles; assignments, the plotting sample and the model are
    written to a new folder under the workspace."""
    return segmentation_report.customer_segmentation(_shoppers(spark, root),
                                                     new_run_folder(spark, "segmentation"))


# --- questions and insight tables ----------------------------------------------------

def _sources(spark: SparkSession, root: str) -> insights.Sources:
    return insights.Sources(
        order_lines=_read(spark, root, t.ORDER_LINES), ad_campaigns=_read(spark, root, t.AD_CAMPAIGNS),
        subscribers=_read(spark, root, t.SUBSCRIBERS), store_weeks=_read(spark, root, t.STORE_WEEKS),
        product_reviews=_read(spark, root, t.PRODUCT_REVIEWS),
        polarity_lexicon=_read(spark, root, t.POLARITY_LEXICON))


def question_intents(spark: SparkSession, root: str) -> DataFrame:
    return question_ops.classify_questions(_read(spark, root, t.CHAT_QUESTIONS))


def chat_answers(spark: SparkSession, root: str) -> DataFrame:
    return insights.chat_answers(_read(spark, root, t.CHAT_QUESTIONS), _sources(spark, root))


def executive_kpis(spark: SparkSession, root: str) -> DataFrame:
    return insights.executive_kpis(_sources(spark, root))


def action_plan(spark: SparkSession, root: str) -> DataFrame:
    return insights.action_plan(_sources(spark, root))


# --- loading datasets and uploaded files ----------------------------------------------

# Raw table behind each stored dataset.
DATASET_SOURCES = {
    "sales": t.ORDER_LINES,
    "customers": t.SHOPPERS,
    "subscribers": t.SUBSCRIBERS,
    "store_sales": t.STORE_WEEKS,
    "campaigns": t.AD_CAMPAIGNS,
    "products": t.PRODUCT_REVIEWS,
}


def stored_tables_root(spark: SparkSession) -> str:
    return f"{workspace(spark)}/tables"


def seed_datasets(spark: SparkSession, root: str) -> DataFrame:
    """Load the six raw datasets into stored tables and report each one's status."""
    sources = {name: _read(spark, root, table) for name, table in DATASET_SOURCES.items()}
    return ingest.seed_datasets(spark, sources, stored_tables_root(spark), on_loaded=_forget_models(spark))


def profile_table(spark: SparkSession, root: str) -> DataFrame:
    """Load the six raw datasets into a new set of stored tables and profile every column of them."""
    tables = new_run_folder(spark, "profiled")
    ingest.seed_datasets(spark, {name: _read(spark, root, table) for name, table in DATASET_SOURCES.items()}, tables)
    return profiles.dataset_profiles({name: store.scan_table(spark, tables, name) for name in DATASET_SOURCES})


def _forget_models(spark: SparkSession):
    """A hook that drops saved churn models when the subscribers table is replaced."""
    def loaded(dataset: str) -> None:
        if dataset == "subscribers":
            churn_ops.invalidate_churn_models(spark, _model_root(spark))

    return loaded


def ingest_upload(spark: SparkSession, root: str) -> DataFrame:
    """Load all uploaded files into a new set of stored tables, with a receipt for each."""
    return upload_stream.ingest_upload(_read(spark, root, t.UPLOADS), new_run_folder(spark, "uploads"), _forget_models(spark))


def normalized_headers(spark: SparkSession, root: str) -> DataFrame:
    return upload_ops.normalized_headers(_read(spark, root, t.UPLOADS))


def upload_cells(spark: SparkSession, root: str) -> DataFrame:
    return upload_ops.upload_cells(_read(spark, root, t.UPLOADS))


def upload_profile(spark: SparkSession, root: str) -> DataFrame:
    return upload_ops.upload_profile(_read(spark, root, t.UPLOADS))


# --- streams ---------------------------------------------------------------------

def question_intent_stream(spark: SparkSession, root: str) -> DataFrame:
    """Classify the question stream and return running counts per intent;
    state lives under the workspace, so a rerun resumes the same stream."""
    state = state_folder(workspace(spark), "question_intents", root)
    return question_stream.question_intent_stream(spark, stream_table(spark, root, t.CHAT_QUESTIONS), state)


def upload_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Keep each dataset's stored table equal to its newest valid upload."""
    state = state_folder(workspace(spark), "upload_ingest", root)
    return upload_stream.upload_stream_ingest(spark, stream_table(spark, root, t.UPLOADS), state, _forget_models(spark))


# --- report exports ----------------------------------------------------------------

def executive_report_export(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Write the executive summary's sections to a new report folder."""
    return reports.executive_report_export(spark, _sources(spark, root), _shoppers(spark, root),
                                           churn_model(spark, root), new_run_folder(spark, "reports/executive"),
                                           fmt)


def workbook_report_export(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Write the analytics workbook's sections to a new report folder."""
    return reports.workbook_report_export(spark, _sources(spark, root), _shoppers(spark, root),
                                          churn_model(spark, root), new_run_folder(spark, "reports/workbook"),
                                          fmt)
