"""Enrich tenders with data from the buyer, firm and work category registers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendertrace.operators.filters import union_all
from tendertrace.operators.skew import join_counted
from tendertrace.procurement import AWARD_ID, BUYER, FIRM, TENDER
from tendertrace.workspace import checkpoint, checkpoint_with_count

LEGAL_FORM = "natura_giuridica_codice"
CATEGORY = "id_categoria"

_AWARD_AMOUNT = "importo_aggiudicazione"
_MAIN_CATEGORY = "P"


def _distinct_tender_firms(operators: DataFrame) -> DataFrame:
    return operators.select(TENDER, FIRM).dropna().distinct()


def get_tender_details(
    notices: DataFrame, operators: DataFrame, categories: DataFrame, buyers: DataFrame
) -> DataFrame:
    """Return one row per tender with its buyer, the buyer's legal form, its main work category and ``n_firms``.

    Conflicts between rows are resolved by taking the minimum non-null value.
    """
    main_categories = categories.where(
        F.col("cod_tipo_categoria") == _MAIN_CATEGORY
    ).select(TENDER, CATEGORY)
    attributes = union_all(
        [
            notices.select(TENDER, BUYER),
            main_categories,
            _distinct_tender_firms(operators),
        ]
    ).dropna(subset=[TENDER])
    agg_exprs = [
        F.min(BUYER).alias(BUYER),
        F.min(CATEGORY).alias(CATEGORY),
        F.count(FIRM).alias("n_firms"),
    ]
    tenders = checkpoint(attributes.groupBy(TENDER).agg(*agg_exprs))
    legal_forms = buyers.groupBy(F.col("codice_fiscale").alias(BUYER)).agg(
        F.min(LEGAL_FORM).alias(LEGAL_FORM)
    )
    enriched = join_counted(
        tenders, *checkpoint_with_count(legal_forms), [BUYER], "left"
    )
    return enriched.select(TENDER, BUYER, LEGAL_FORM, CATEGORY, "n_firms")


def compute_buyer_concentration(
    notices: DataFrame, awards: DataFrame, operators: DataFrame
) -> DataFrame:
    """Compute the top firm's share of each buyer's awarded amount and the sum of squared shares (Herfindahl index).

    A tender's amount comes from its latest award and is split equally among the members of a winning group.
    """
    tender_firms = checkpoint(_distinct_tender_firms(operators))
    positive_awards = awards.where(F.col(_AWARD_AMOUNT) > 0).select(
        TENDER, F.struct(AWARD_ID, _AWARD_AMOUNT).alias("award")
    )
    tenders = (
        union_all([notices.select(TENDER, BUYER), positive_awards, tender_firms])
        .groupBy(TENDER)
        .agg(
            F.min(BUYER).alias(BUYER),
            F.try_divide(F.max("award")[_AWARD_AMOUNT], F.count(FIRM)).alias("part"),
            F.min(FIRM).alias("first_firm"),
        )
    )
    allocations = join_counted(
        tender_firms, *checkpoint_with_count(tenders.dropna()), [TENDER], "inner"
    )
    # Count each tender only for its first firm to avoid a distinct count.
    firm_totals = allocations.groupBy(BUYER, FIRM).agg(
        F.sum("part").alias("amount"),
        F.count_if(F.col(FIRM) == F.col("first_firm")).alias("n_tenders"),
    )
    total = F.sum("amount")
    return firm_totals.groupBy(BUYER).agg(
        F.sum("n_tenders").alias("n_tenders"),
        F.count("*").alias("n_firms"),
        total.alias("total_awarded"),
        (F.max("amount") / total).alias("top_share"),
        F.try_divide(F.sum(F.col("amount") * F.col("amount")), total * total).alias(
            "concentration"
        ),
    )
