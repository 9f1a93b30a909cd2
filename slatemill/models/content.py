"""Content-based slates for cold-start users, new programs and second-stage reranking."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from slatemill.functions.numeric import round_half_up
from slatemill.functions.text import normalize_text
from slatemill.models.distributed import ItemTable
from slatemill.models.retrieval import (
    EXCLUDED_SCORE,
    RETRIEVED_SCORE,
    Ranker,
    retrieve_top_items,
)
from slatemill.operators.features import with_category
from slatemill.operators.joins import lookup_join
from slatemill.operators.popularity import (
    EMPTY_ITEMS_EXPR,
    get_top_item_ids,
    collect_top_items,
    explode_slates,
    build_slate_rows,
    with_popular_slate,
)
from slatemill.operators.training_set import TrainingSet
from slatemill.sources.scratch import materialize

MATCHED_ATTRIBUTES = ("category", "venue", "age_band")


def stated_interest_slates(
    cold_users: DataFrame, items: DataFrame, n: int
) -> DataFrame:
    """Build slates for cold-start users from their stated categories, backfilled with popular items.

    Matching ignores case and surrounding whitespace. Users with no matching interest fall back to
    popularity ranking, with ``personalised`` set to false.
    """
    boosted_score_expr = "0.5D * popularity + 0.5D"
    items_by_interest = items.selectExpr(
        "item_id",
        f"{normalize_text('category')} AS interest",
        f"{boosted_score_expr} AS boosted",
    )
    top_items = collect_top_items(items_by_interest, "boosted", n, ["interest"])
    interests_expr = f"array_distinct(transform(stated_categories, stated -> {normalize_text('stated')}))"
    interests = cold_users.selectExpr(
        "user_id", f"explode_outer({interests_expr}) AS interest"
    )
    slates = (
        lookup_join(interests, top_items, ["interest"], "left")
        .groupBy("user_id")
        .agg(
            expr(
                f"slice(sort_array(flatten(collect_list(head))), 1, {n}).item_id AS matched"
            )
        )
        .withColumn("overall", get_top_item_ids(items, n))
        .selectExpr(
            "user_id",
            "size(matched) AS n_matched",
            f"slice(array_union(matched, overall), 1, {n}) AS slate",
        )
    )
    score_expr = f"IF(slate_rank <= n_matched, {boosted_score_expr}, IF(n_matched > 0, 0.5D, 1D) * popularity)"
    return build_slate_rows(slates, items, score_expr, "n_matched > 0 AS personalised")


def rerank_by_category_mix(
    training: TrainingSet, n_candidates: int, n: int
) -> DataFrame:
    """Retrieve each user's most popular unseen items, then rerank by popularity and the user's category shares."""
    category_counts_expr = "transform(array_distinct(categories), c -> (c, size(categories) - size(array_remove(categories, c))))"
    users = (
        with_category(training.train, training.items)
        .groupBy("user_id")
        .agg(
            expr("collect_list(item_id) AS seen"),
            expr("collect_list(category) AS categories"),
        )
        .selectExpr(
            "user_id", "seen", f"map_from_entries({category_counts_expr}) AS mix"
        )
    )
    popular_slates = with_popular_slate(
        users, training.items, n_candidates, training.longest_history
    )
    candidates = lookup_join(
        explode_slates(popular_slates), training.items, ["item_id"]
    ).selectExpr(
        "user_id",
        "item_id",
        "category",
        "slate_rank AS candidate_rank",
        "0.5D * popularity + 0.5D * (coalesce(mix[category], 0) / size(seen)) AS score",
    )
    rank_expr = "row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS slate_rank"
    return (
        candidates.selectExpr("*", rank_expr)
        .filter(f"slate_rank <= {n}")
        .selectExpr(
            "user_id",
            "slate_rank",
            "item_id",
            f"{round_half_up('score')} AS score",
            "category",
            "candidate_rank",
        )
    )


def attribute_match_slates(
    train: DataFrame, programs: DataFrame, candidates: DataFrame, n: int
) -> DataFrame:
    """Return each user's top ``n`` ``candidates``, ranked by attribute matches with the user's training history.

    ``n_matches`` counts matching attributes across the whole history; nulls never match. ``score`` is that
    count divided by the maximum possible. Programs with no matches are excluded.
    """
    attribute_tokens_expr = ", ".join(
        f"concat('{i}', {name})" for i, name in enumerate(MATCHED_ATTRIBUTES)
    )
    feature_exprs = ("item_id", f"array({attribute_tokens_expr}) AS traits")
    candidates = materialize(candidates.selectExpr(*feature_exprs))
    n_candidates, avg_bytes = candidates.selectExpr(
        "count(*)", "avg(octet_length(concat_ws('', traits)))"
    ).first()
    items = ItemTable(
        candidates,
        n_candidates,
        width=len(MATCHED_ATTRIBUTES) + int(avg_bytes or 0) // 8,
    )

    users = (
        lookup_join(train, programs.selectExpr(*feature_exprs), ["item_id"])
        .groupBy("user_id")
        .agg(
            expr("flatten(collect_list(traits)) AS traits"),
            expr("count(*) AS n_history"),
        )
        .selectExpr("*", f"{EMPTY_ITEMS_EXPR} AS seen")
    )
    slates = retrieve_top_items(
        users, items, n, keep=("user_id", "n_history"), make_ranker=AttributeMatchRanker
    )
    return with_category(explode_slates(slates), programs).selectExpr(
        "user_id",
        "slate_rank",
        "item_id",
        f"{RETRIEVED_SCORE} / ({len(MATCHED_ATTRIBUTES)} * n_history) AS score",
        "category",
        f"CAST({RETRIEVED_SCORE} AS BIGINT) AS n_matches",
    )


class AttributeMatchRanker(Ranker):
    """Scores an item by how often its ``traits`` occur in the user's ``traits``."""

    def __init__(self, items: pa.Table):
        super().__init__(items)
        traits = pc.list_flatten(items["traits"])
        self.vocabulary = traits.unique().drop_null()
        self.item_codes = self._codes(traits).reshape(-1, len(MATCHED_ATTRIBUTES))

    def scores(self, users: pa.RecordBatch) -> np.ndarray:
        counts = np.zeros((len(users), len(self.vocabulary) + 1))
        rows = pc.list_parent_indices(users["traits"]).to_numpy()
        np.add.at(counts, (rows, self._codes(users["traits"].flatten())), 1.0)
        counts[:, -1] = 0
        matches = sum(counts.take(codes, axis=1) for codes in self.item_codes.T)
        return np.where(matches > 0, matches, EXCLUDED_SCORE)

    def _codes(self, traits: pa.Array) -> np.ndarray:
        """Encode traits as vocabulary indices. Nulls and out-of-vocabulary traits map to ``len(vocabulary)``."""
        return (
            pc.index_in(traits, self.vocabulary)
            .fill_null(len(self.vocabulary))
            .to_numpy()
        )
