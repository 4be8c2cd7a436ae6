"""Learned jobs: a rating model from title attributes, and genre tags from overview text.

Training never sees the labels of holdout rows; predictions are produced for
every labelled row so the holdout can be scored against its labels.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from movielake.functions.dump import split_list
from movielake.operators.similarity import similar_pairs
from movielake.functions.text import word_set
from movielake.plans.movies import eligible_movies
from movielake.plans.ratings import best_rating
from movielake.session import shared_folder


def similar_titles(basics_raw: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs of eligible movies whose primary-title word sets (3 words or more) nearly match."""
    movies = eligible_movies(basics_raw, ["imdb_title_id", "primary_title"])
    sets = movies.select(F.col("imdb_title_id").alias("id"), word_set("primary_title").alias("words"))
    sets = sets.where(F.size("words") >= 3)
    return similar_pairs(sets, threshold)


# --- rating model -------------------------------------------------------------------------------


def _attribute_tokens(runtime_mean: float) -> list:
    """Model inputs from a movie's basics row: genre and decade tokens, runtime."""
    decade = F.when(F.col("start_year").isNotNull(), F.concat(F.lit("decade="), F.floor(F.col("start_year") / 10).cast("string")))
    tokens = F.concat(
        F.coalesce(split_list("genres"), F.array().cast("array<string>")),
        F.array(F.coalesce(decade, F.lit("decade=unknown"))),
        F.array(F.when(F.col("runtime").isNull(), F.lit("runtime=unknown")).otherwise(F.lit("runtime=known"))),
    )
    runtime = F.coalesce(F.col("runtime").cast("double"), F.lit(runtime_mean)) / F.lit(100.0)
    return [tokens.alias("tokens"), runtime.alias("runtime_scaled")]


def rating_regression(basics_raw: DataFrame, ratings_raw: DataFrame) -> DataFrame:
    """Predicted IMDb rating of each rated eligible movie; ids ending in 0 are held out."""
    movies = eligible_movies(basics_raw, ["imdb_title_id", "genres", "runtime", "start_year"])
    rated = movies.join(best_rating(ratings_raw), F.col("tconst") == F.col("imdb_title_id"), "inner")
    rated = rated.withColumn("holdout", F.col("imdb_title_id").endswith("0"))
    train = rated.where(~F.col("holdout"))
    runtime_mean = train.agg(F.avg("runtime")).first()[0] or 0.0
    featured = rated.select("imdb_title_id", "holdout", "averageRating", *_attribute_tokens(runtime_mean))
    pipeline = Pipeline(
        stages=[
            CountVectorizer(inputCol="tokens", outputCol="token_vec", binary=True, minDF=1.0),
            VectorAssembler(inputCols=["token_vec", "runtime_scaled"], outputCol="features"),
            LinearRegression(featuresCol="features", labelCol="averageRating", regParam=0.01, elasticNetParam=0.0),
        ]
    )
    model = pipeline.fit(featured.where(~F.col("holdout")))
    scored = model.transform(featured)
    return scored.select("imdb_title_id", F.col("prediction").alias("predicted"), "holdout")


# --- genre tags -----------------------------------------------------------------------------------


def overview_words(docs: DataFrame) -> DataFrame:
    """Distinct lower-case words of each document's overview: ``id, word``."""
    words = F.array_distinct(F.filter(F.split(F.lower("overview"), r"[^\p{L}\p{M}]+"), lambda w: w != F.lit("")))
    return docs.select("id", F.explode(words).alias("word"))


#: Steps in which one unit of score is told apart when the widest gap is chosen.
GAP_STEPS = 4


def widest_gap(behind: DataFrame, truth: DataFrame) -> int:
    """The gap up to which tags agree best (F1) with the true genres of training documents.

    Tags are counted by gap first, so the driver sees one row for each gap.
    """
    trained = behind.join(truth.select("id").distinct().hint("merge"), "id", "left_semi")
    hits = trained.join(truth.withColumn("hit", F.lit(1)).hint("merge"), ["id", "genre"], "left")
    counts = hits.groupBy("gap").agg(F.count(F.lit(1)).alias("tags"), F.count("hit").alias("hits")).orderBy("gap").collect()
    total, tags, right, best, widest = truth.count(), 0, 0, -1.0, 0
    for row in counts:
        tags, right = tags + row.tags, right + row.hits
        if 2 * right / (tags + total) > best:
            best, widest = 2 * right / (tags + total), row.gap
    return widest


def _by_size(learned: DataFrame, few: int = 100_000) -> DataFrame:
    """Keeps what was learned; joins copy it to every task if it has few rows, and sort both sides otherwise."""
    kept = learned.checkpoint()
    return kept.hint("broadcast" if kept.count() <= few else "merge")


def genre_from_overview(latest: DataFrame) -> DataFrame:
    """Genres tagged from overview words by a naive Bayes model per genre.

    For each genre the model weighs every training word by how much more
    often it appears in documents of that genre than in others (Laplace
    smoothed word presence).  A document gets its best genre and every other
    whose score is close enough to the best; how close is learned from the
    training documents' own genres.
    Training is one aggregation over (genre, word) for all genres at once.

    Tables with rows for every document or its words are joined by sorting.
    Spark guesses their size from the files, far too low once texts are split into words,
    and would send them whole through the driver.
    """
    shared_folder(latest.sparkSession)  # checkpoints go there
    docs = latest.where((F.length(F.coalesce("overview", F.lit(""))) > 0) & (F.size("genre_names") > 0))
    docs = docs.select("id", "overview", F.array_distinct("genre_names").alias("genres"))
    docs = docs.withColumn("holdout", (F.col("id") % 10) == 0)
    train = docs.where(~F.col("holdout"))
    words = overview_words(docs)
    train_words = words.join(train.select("id").hint("merge"), "id", "left_semi")
    train_genres = train.select("id", F.explode("genres").alias("genre"))
    n_train = train.count()

    docs_per_genre = train_genres.groupBy("genre").agg(F.count(F.lit(1)).alias("n_pos"))
    doc_freq = _by_size(train_words.groupBy("word").agg(F.count(F.lit(1)).alias("df")))
    together = train_words.join(train_genres.hint("merge"), "id").groupBy("genre", "word").agg(F.count(F.lit(1)).alias("cp"))
    n_neg = F.lit(n_train) - F.col("n_pos")
    weights = _by_size(
        together.join(doc_freq, "word")
        .select(
            "genre",
            "word",
            (F.log(F.col("cp") + 1) - F.log(F.col("df") - F.col("cp") + 1) + F.log(F.col("df") + 1)).alias("weight"),
        )
    )
    # Score = prior + sum over known words of log-odds; the terms every
    # genre shares for a word it never co-occurs with are folded into the
    # per-document base below, so only co-occurring pairs are joined.
    genre_terms = docs_per_genre.select(
        "genre",
        F.log((F.col("n_pos") + 1) / (n_neg + 1)).alias("prior"),
        (F.log(F.lit(1.0) / (F.col("n_pos") + 2)) - F.log(F.lit(1.0) / (n_neg + 2))).alias("absent"),
    )
    known = words.join(doc_freq, "word")
    base = known.groupBy("id").agg(
        F.count(F.lit(1)).alias("known_words"), F.sum(-F.log(F.col("df") + 1)).alias("base")
    )
    sparse = known.join(weights, "word").groupBy("id", "genre").agg(F.sum("weight").alias("evidence"))
    scored = (
        sparse.join(base.hint("merge"), "id")
        .join(F.broadcast(genre_terms), "genre")
        .select(
            "id",
            "genre",
            (F.col("prior") + F.col("base") + F.col("known_words") * F.col("absent") + F.col("evidence")).alias("score"),
        )
    )
    best = scored.groupBy("id").agg(F.max("score").alias("best"))
    behind = scored.join(best.hint("merge"), "id").select("id", "genre", F.floor((F.col("best") - F.col("score")) * GAP_STEPS).alias("gap"))
    chosen = behind.where(F.col("gap") <= widest_gap(behind, train_genres))
    tags = chosen.groupBy("id").agg(F.sort_array(F.collect_list("genre")).alias("predicted"))
    out = docs.select("id", "holdout").join(tags.hint("merge"), "id", "left")
    return out.select("id", F.coalesce("predicted", F.array().cast("array<string>")).alias("predicted"), "holdout")
