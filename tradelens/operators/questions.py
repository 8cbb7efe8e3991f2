"""Analytics questions: intent classification by ordered keyword phrases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Intents in priority order with their trigger phrases; a question takes the
# first intent with a phrase contained in its lower-cased text (no word
# boundaries), otherwise ``help``.
INTENT_PHRASES = (
    ("best_product", ("best product", "product performed best", "top product", "highest sales product",
                      "best performing product")),
    ("campaign_roi", ("highest roi", "best campaign", "campaign generated highest roi", "marketing campaign roi",
                      "top marketing")),
    ("losses", ("sales decrease", "why did sales drop", "sales drop", "sales decline", "unprofitable", "losses",
                "loss")),
    ("churn", ("churn", "leaving", "customer retention", "lose customer")),
    ("forecast", ("forecast", "predict sales", "future sales", "next month", "arima")),
)
FALLBACK_INTENT = "help"
INTENTS = tuple(name for name, _ in INTENT_PHRASES) + (FALLBACK_INTENT,)


def intent_of(message: Column, rules=INTENT_PHRASES) -> Column:
    """The first matching intent of a message column (null or empty is help)."""
    text = F.lower(F.coalesce(message, F.lit("")))
    expr = None
    for name, phrases in rules:
        hit = None
        for p in phrases:
            c = text.contains(F.lit(p))
            hit = c if hit is None else (hit | c)
        expr = F.when(hit, F.lit(name)) if expr is None else expr.when(hit, F.lit(name))
    return expr.otherwise(F.lit(FALLBACK_INTENT))


def classify_questions(questions: DataFrame) -> DataFrame:
    return questions.select("question_id", intent_of(F.col("message")).alias("intent"))


def _intent_sql() -> str:
    cases = []
    for name, phrases in INTENT_PHRASES:
        cond = " OR ".join(f"contains(lower(coalesce(message, '')), '{p}')" for p in phrases)
        cases.append(f"WHEN {cond} THEN '{name}'")
    return "CASE " + " ".join(cases) + f" ELSE '{FALLBACK_INTENT}' END"


QUESTION_INTENTS_SQL = f"SELECT question_id, {_intent_sql()} AS intent FROM chat_questions"
