"""Ready-to-run reports and jobs over a folder of the project's tables.

Every function here takes a SparkSession and the folder holding the tables
(``survey_responses.parquet``, ``prediction_history.parquet``, ...) and returns a DataFrame.
Jobs that write (publishing, training, exports) work in fresh folders under the session's
shared folder (``spark.checkpoint.dir``) and never modify the input tables: the predictions
table they append to is the given history plus their own appended partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reasonscope import profiles
from reasonscope.functions.text import normalize_for_profile
from reasonscope.operators import affect as affect_ops
from reasonscope.operators import answers, explain, features, labelling, linear, reports, sampling
from reasonscope.operators import metrics as metrics_ops
from reasonscope.operators import split as split_ops
from reasonscope.operators import model as model_ops
from reasonscope.operators.parallel import cut_lineage, save_rows, spread
from reasonscope.operators.decide import PREDICTION_FIELDS, classify, rank_reasons as rank
from reasonscope.operators.training_set import build_training_set, prepared_comments
from reasonscope.plans import backfill as backfill_ops
from reasonscope.plans import cleaning
from reasonscope.plans import edits
from reasonscope.plans import etl
from reasonscope.plans import label_review
from reasonscope.plans import publish as pub
from reasonscope.plans import train as train_ops
from reasonscope.plans import tuning
from reasonscope.plans.model_store import ModelStore, retrain
from reasonscope.plans.store import PredictionStore
from reasonscope.sources import delimited, storage
from reasonscope.sources import tables as tbl

DEFAULT_AS_OF = dt.date(2024, 3, 10)
DEFAULT_RESCORE_DAY = dt.date(2024, 3, 7)
# loader tag written in the audit column of published rows
DEFAULT_TAG = "svc_nps-reasons-batch"


def default_run_ts(as_of) -> str:
    """Runs without an explicit time stamp are stamped at midnight of their run date."""
    return pub.timestamp_text(dt.date.fromisoformat(str(as_of)) if not isinstance(as_of, dt.date) else as_of)


def new_store(spark: SparkSession, tables_dir: str) -> PredictionStore:
    """A predictions table made of the stored history plus a fresh folder for appends."""
    return PredictionStore(
        storage.new_folder(spark, "predictions"), (tbl.table_path(tables_dir, "prediction_history"),)
    )


# ---- extract -------------------------------------------------------------------------------

def extract_batch_hsp(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The day's unscored detractor comments of the Spanish-language sites (the batch dataset)."""
    return etl.batch_dataset(spark, tables_dir, profiles.HSP, as_of)


def extract_batch_mlb(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The day's unscored detractor comments of the Portuguese-language site."""
    return etl.batch_dataset(spark, tables_dir, profiles.MLB, as_of)


# ---- text and features ---------------------------------------------------------------------

def _profile_comments(spark, tables_dir, profile) -> DataFrame:
    r = tbl.survey_responses(spark, tables_dir)
    return spread(r.where(F.col("COMMENTS").isNotNull() & F.col("SITE").isin(list(profile.sites))))


def normalize_text(spark: SparkSession, tables_dir: str, profile="HSP") -> DataFrame:
    """Every survey comment as the classifier of the profile reads it."""
    profile = profiles.get(profile)
    r = spread(tbl.survey_responses(spark, tables_dir).where(F.col("COMMENTS").isNotNull()))
    return r.select("SURVEY_ID", "COMMENTS", normalize_for_profile(F.col("COMMENTS"), profile).alias("NORMALISED"))


def training_set(spark: SparkSession, tables_dir: str, profile="HSP") -> DataFrame:
    profile = profiles.get(profile)
    return build_training_set(tbl.labelled_comments(spark, tables_dir, profile), profile)


def word_ngrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per prepared training comment, each distinct word 1- to 3-gram and its count."""
    t = training_set(spark, tables_dir, "HSP")
    return features.word_ngrams(t, "row_id", "COMMENTS_PREPROCESADOS")


def tfidf_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vocabulary, document frequency and smoothed IDF of the prepared training comments."""
    t = training_set(spark, tables_dir, "HSP")
    return features.fit_vocabulary(t, "row_id", "COMMENTS_PREPROCESADOS")


def tfidf_features(spark: SparkSession, tables_dir: str, profile="HSP") -> DataFrame:
    """TF-IDF weights of every comment of the profile's sites under the stored vocabulary."""
    profile = profiles.get(profile)
    model = model_ops.load_stored(spark, tables_dir, profile)
    rows = _profile_comments(spark, tables_dir, profile).select(
        "SURVEY_ID", "LOADED_AT", normalize_for_profile(F.col("COMMENTS"), profile).alias("_t"))
    vocab = model.vocabulary().select("term", "idf")
    local = features.local_vocabulary(vocab)
    if local is not None:
        return features.local_tfidf(rows, ["SURVEY_ID", "LOADED_AT"], "_t", local)
    rows = rows.select(F.struct(F.monotonically_increasing_id().alias("n"), "SURVEY_ID", "LOADED_AT").alias("row"), "_t")
    return features.tfidf(rows, "row", "_t", vocab).select("row.SURVEY_ID", "row.LOADED_AT", "term", "weight")


# ---- scoring -------------------------------------------------------------------------------

def _prediction_columns(df: DataFrame) -> DataFrame:
    return df.select("SURVEY_ID", *[F.col("prediction")[f].alias(f) for f in PREDICTION_FIELDS])


def rank_reasons(spark: SparkSession, tables_dir: str, profile="HSP") -> DataFrame:
    """Raw model ranking of every comment of the profile's sites (no phrases, no rules)."""
    profile = profiles.get(profile)
    model = model_ops.load_stored(spark, tables_dir, profile)
    rows = _profile_comments(spark, tables_dir, profile).select("SURVEY_ID", "COMMENTS")
    return _prediction_columns(rank(rows, model, "COMMENTS"))


def classify_comments(spark: SparkSession, tables_dir: str, profile="HSP") -> DataFrame:
    """Top two reasons of every Spanish-site comment, with outlier phrases and swap rules."""
    profile = profiles.get(profile)
    model = model_ops.load_stored(spark, tables_dir, profile)
    rows = _profile_comments(spark, tables_dir, profile).select("SURVEY_ID", "COMMENTS")
    return _prediction_columns(classify(rows, model, "COMMENTS"))


def classify_comments_mlb(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top two reasons of every MLB comment with the MLB model (no phrases or rules)."""
    return classify_comments(spark, tables_dir, "MLB")


def explain_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three terms that spoke most for each comment's first reason, for all profiles' sites."""
    found = None
    for name in ("HSP", "MLB"):
        model = model_ops.load_stored(spark, tables_dir, name)
        part = explain.explain(_profile_comments(spark, tables_dir, model.profile), model, ["SURVEY_ID", "LOADED_AT"])
        found = part if found is None else found.unionByName(part)
    return found


# ---- publishing ----------------------------------------------------------------------------

def score_and_publish(
    spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, run_ts=None, tag: str = DEFAULT_TAG,
    profile="HSP", store: PredictionStore | None = None, with_affect: bool = False,
) -> DataFrame:
    """Daily job: score the day's unscored detractor comments and append them; returns the rows
    appended."""
    profile = profiles.get(profile)
    store = store or new_store(spark, tables_dir)
    model = model_ops.load_stored(spark, tables_dir, profile)
    affect = tbl.affect_outputs(spark, tables_dir) if with_affect else None
    return pub.score_and_publish(
        spark, tbl.survey_responses(spark, tables_dir), store, model, as_of,
        run_ts or default_run_ts(as_of), tag, affect,
    )


def score_and_publish_mlb(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, run_ts=None, tag: str = DEFAULT_TAG) -> DataFrame:
    """Daily MLB job with the MLB model."""
    return score_and_publish(spark, tables_dir, as_of, run_ts, tag, profile="MLB")


def score_and_publish_with_affect(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, run_ts=None, tag: str = DEFAULT_TAG) -> DataFrame:
    """Daily HSP job with sentiment and emotion results attached instead of placeholders."""
    return score_and_publish(spark, tables_dir, as_of, run_ts, tag, with_affect=True)


def rescore_day(spark: SparkSession, tables_dir: str, day=DEFAULT_RESCORE_DAY, profile="HSP", run_ts=None, tag: str = DEFAULT_TAG) -> DataFrame:
    """One response day re-scored with the stored model, in the published shape, not appended."""
    profile = profiles.get(profile)
    model = model_ops.load_stored(spark, tables_dir, profile)
    as_of = pub.extract_day_to_as_of(day)
    return pub.rescore_day(tbl.survey_responses(spark, tables_dir), model, day, run_ts or default_run_ts(as_of), tag)


# ---- reports -------------------------------------------------------------------------------

ALL_SITES = profiles.HSP_SITES + profiles.MLB.sites


def detractor_counts_by_quarter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.detractor_counts_by_quarter(tbl.survey_responses(spark, tables_dir))


def late_response_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.late_response_audit(
        tbl.survey_responses(spark, tables_dir), tbl.prediction_history(spark, tables_dir), ALL_SITES
    )


def unscored_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.unscored_backlog(
        tbl.survey_responses(spark, tables_dir), tbl.prediction_history(spark, tables_dir), ALL_SITES
    )


def duplicate_predictions_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.duplicate_predictions_audit(tbl.prediction_history(spark, tables_dir))


def reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.reason_counts(tbl.prediction_history(spark, tables_dir))


def reason_counts_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.reason_counts_by_day(tbl.prediction_history(spark, tables_dir))


def reason_share_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly mix of predicted first reasons, to spot shifts in why customers are unhappy."""
    return reports.reason_share_by_week(tbl.prediction_history(spark, tables_dir))


def reason_share_by_site_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly mix of predicted first reasons per site, to see where complaints shift."""
    return answers.reason_share_by_site_week(tbl.survey_responses(spark, tables_dir), tbl.prediction_history(spark, tables_dir))


def rejected_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that the daily publish sets aside per site and day, to find broken upstream loads."""
    return answers.rejected_rows_report(
        tbl.survey_responses(spark, tables_dir), tbl.prediction_history(spark, tables_dir), ALL_SITES
    )


def nps_points_lost_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score points that each predicted reason costs per site and month, to decide what to fix first."""
    return answers.nps_points_lost_by_reason(tbl.survey_responses(spark, tables_dir), tbl.prediction_history(spark, tables_dir))


def recovery_after_complaint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often customers answer better after a complaint, to see which problems lose them for good."""
    return answers.recovery_after_complaint(tbl.survey_responses(spark, tables_dir), tbl.prediction_history(spark, tables_dir))


def ticked_vs_predicted_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticked against predicted reasons, to watch the models without new labels."""
    models = [model_ops.load_stored(spark, tables_dir, name) for name in ("HSP", "MLB")]
    return answers.ticked_vs_predicted_reasons(tbl.survey_responses(spark, tables_dir), models)


def clean_predictions_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predictions table rewritten with each answer's latest prediction only."""
    return cleaning.clean(spark, new_store(spark, tables_dir), "clean")


def rescore_published(spark: SparkSession, tables_dir: str, run_ts="2024-07-01 00:00:00") -> DataFrame:
    """The predictions table with every stored comment scored again by the current models."""
    models = {name: model_ops.load_stored(spark, tables_dir, name) for name in ("HSP", "MLB")}
    return cleaning.rescore(spark, new_store(spark, tables_dir), models, run_ts)


def update_edited_answers(spark: SparkSession, tables_dir: str, run_ts="2024-07-01 00:00:00") -> DataFrame:
    """The predictions table after following customers who edited their survey answers."""
    models = {name: model_ops.load_stored(spark, tables_dir, name) for name in ("HSP", "MLB")}
    return edits.update_edited(spark, tbl.survey_responses(spark, tables_dir), new_store(spark, tables_dir), models, run_ts)


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    a = reports.null_profile(spark.read.parquet(tbl.table_path(tables_dir, "survey_responses")), "survey_responses")
    b = reports.null_profile(spark.read.parquet(tbl.table_path(tables_dir, "prediction_history")), "prediction_history")
    return a.unionByName(b)


def preview_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.preview_rows(tbl.prediction_history(spark, tables_dir))


def training_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.training_class_counts({
        "HSP": training_set(spark, tables_dir, "HSP"),
        "MLB": training_set(spark, tables_dir, "MLB"),
    })


# ---- affect --------------------------------------------------------------------------------

def attach_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return affect_ops.attach_sentiment(tbl.affect_outputs(spark, tables_dir))


def attach_negative_emotion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return affect_ops.attach_negative_emotion(tbl.affect_outputs(spark, tables_dir))




# ---- training data -------------------------------------------------------------------------

def build_training_set_hsp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hand-labelled Spanish comments prepared for training (validated and saved)."""
    return etl.training_dataset(spark, tables_dir, profiles.HSP)


def build_training_set_mlb(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hand-labelled Portuguese comments prepared for the MLB profile (validated and saved)."""
    return etl.training_dataset(spark, tables_dir, profiles.MLB)


def select_comments_to_label(spark: SparkSession, tables_dir: str, per_reason: int = 200) -> DataFrame:
    """The comments to label next: those whose reason the models are least sure of, each text once."""
    responses, found = tbl.survey_responses(spark, tables_dir), None
    for name in ("HSP", "MLB"):
        model = model_ops.load_stored(spark, tables_dir, name)
        part = labelling.unsure_comments(responses, tbl.labelled_comments(spark, tables_dir, model.profile), model, per_reason)
        found = part if found is None else found.unionByName(part)
    return found


def find_suspect_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hand labels beside the reason that a model trained on other comments gives, to find wrong labels."""
    return label_review.suspect_labels(spark, etl.training_dataset(spark, tables_dir, "HSP"), "HSP")


# ---- sampling and training -----------------------------------------------------------------

def _whole_set(spark: SparkSession, tables_dir: str, profile="HSP") -> tuple[DataFrame, DataFrame]:
    """The prepared training comments and their vocabulary."""
    # Saved once, as the vocabulary and the vectors each read the normalised texts several times.
    t = save_rows(training_set(spark, tables_dir, profile))
    return t, cut_lineage(features.fit_vocabulary(t, "row_id", "COMMENTS_PREPROCESADOS"))


def _whole_set_vectors(spark: SparkSession, tables_dir: str, profile="HSP") -> tuple[DataFrame, DataFrame, DataFrame]:
    """The prepared training comments, their numbered terms and their vectors by these numbers."""
    t, vocab = _whole_set(spark, tables_dir, profile)
    index, vectors = linear.number_comments(t, "row_id", "COMMENTS_PREPROCESADOS", "y", vocab)
    return t, index, save_rows(vectors)


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """70/30 split of the prepared HSP training set keeping every class's share."""
    t = etl.training_dataset(spark, tables_dir, "HSP")
    return split_ops.stratified_split(t, "row_id", "y", train_ops.TEST_FRACTION, train_ops.SEED).select("row_id", "y", "part")


def smote_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact five nearest same-class neighbours of every prepared HSP training comment."""
    _, _, vectors = _whole_set_vectors(spark, tables_dir)
    return sampling.exact_neighbors(vectors)


def smote_neighbors_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate five nearest same-class neighbours (LSH candidates, exact distances)."""
    _, _, vectors = _whole_set_vectors(spark, tables_dir)
    return sampling.approx_neighbors(vectors)


def smote_oversample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prepared HSP training vectors balanced by SMOTE."""
    t, vocab = _whole_set(spark, tables_dir)
    columns = ("row_id", "COMMENTS_PREPROCESADOS", "y")
    local = features.local_vocabulary(vocab.select("term", "idf"))
    vectors = save_rows(features.training_vectors(t, *columns, vocab) if local is None else features.local_vectors(t, *columns, local))
    neighbors = save_rows(sampling.exact_neighbors(sampling.growing(vectors)))
    balanced = sampling.smote(vectors, neighbors, seed=train_ops.SEED)
    return balanced if local is None else features.with_names(balanced, local)


def train_linear(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-vs-rest modified-Huber weights fitted on the whole prepared HSP training set."""
    t, index, vectors = _whole_set_vectors(spark, tables_dir)
    labels = train_ops.label_names(t)
    weights, intercepts, _ = linear.fit_packed(vectors.withColumnsRenamed({"terms": "idx", "weights": "val"}), index, len(labels))
    folder = storage.new_folder(spark, "linear-weights")
    per_class = weights.select("term", F.posexplode("weights").alias("y", "weight"))
    bias = spark.createDataFrame([(y, None, b) for y, b in enumerate(intercepts)], "y int, term string, weight double")
    out = per_class.select(F.col("y").cast("int").alias("y"), "term", "weight").unionByName(bias)
    out.write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


def _train(spark: SparkSession, tables_dir: str, profile) -> train_ops.TrainingResult:
    t = etl.training_dataset(spark, tables_dir, profile)
    return train_ops.train_and_evaluate(spark, t, profile, storage.new_folder(spark, f"model-{profiles.get(profile).name.lower()}"))


def train_and_evaluate_hsp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the HSP reason classifier and report hold-out F1 overall and per class."""
    return _train(spark, tables_dir, "HSP").metrics


def train_and_evaluate_mlb(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the MLB reason classifier and report hold-out F1 overall and per class."""
    return _train(spark, tables_dir, "MLB").metrics


def new_model_store(spark: SparkSession, tables_dir: str) -> ModelStore:
    """A store of models whose current one is the stored HSP model."""
    store = ModelStore(storage.new_folder(spark, "models"))
    model_ops.save(spark, model_ops.load_stored(spark, tables_dir, "HSP"), f"{store.folder}/stored")
    store.use(spark, "stored")
    return store


def retrain_and_promote(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retrain the HSP model; the better of it and the stored one is what the model store then loads."""
    return retrain(spark, etl.training_dataset(spark, tables_dir, "HSP"), new_model_store(spark, tables_dir))


def tune_swap_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well each pair of limits of the HSP swap rules agrees with the hand labels; the best is put to use."""
    comments = prepared_comments(tbl.labelled_comments(spark, tables_dir, profiles.HSP), profiles.HSP)
    return tuning.tune_swap_limits(spark, comments, new_model_store(spark, tables_dir))


def model_report_on_labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision, recall, F1 and support of the stored HSP model on all prepared labelled comments."""
    model = model_ops.load_stored(spark, tables_dir, "HSP")
    t = training_set(spark, tables_dir, "HSP")
    label_arr = F.array(*[F.lit(x) for x in model.labels])
    pred = train_ops.predict_codes(model, t.select("categories", "COMMENTS_PREPROCESADOS")).select(
        F.col("categories").alias("truth"), F.element_at(label_arr, F.col("pred_y") + 1).alias("pred")
    )
    return metrics_ops.report(pred, list(model.labels))


def model_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save both stored models to model folders and load them back; returns the reloaded vocabulary."""
    out = None
    for name in ("HSP", "MLB"):
        model = model_ops.load_stored(spark, tables_dir, name)
        folder = model_ops.save(spark, model, storage.new_folder(spark, f"model-{name.lower()}"))
        back = model_ops.load(spark, folder)
        part = back.terms.select(F.lit(name).alias("PROFILE"), "TERM", "IDF", "WEIGHTS")
        out = part if out is None else out.unionByName(part)
    return out


def train_then_score_day(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, run_ts=None, tag: str = DEFAULT_TAG) -> DataFrame:
    """Retrain the HSP model, then score and publish one day's batch with it."""
    result = _train(spark, tables_dir, "HSP")
    store = new_store(spark, tables_dir)
    return pub.score_and_publish(
        spark, tbl.survey_responses(spark, tables_dir), store, result.model, as_of,
        run_ts or default_run_ts(as_of), tag,
    )


# ---- ranges, restarts, exports, entry point ------------------------------------------------

DEFAULT_FIRST = dt.date(2024, 2, 1)
DEFAULT_LAST = dt.date(2024, 6, 30)


def backfill_scoring_range(
    spark: SparkSession, tables_dir: str, first=DEFAULT_FIRST, last=DEFAULT_LAST, tag: str = DEFAULT_TAG,
) -> DataFrame:
    """The daily HSP publish for every run date of a range; returns all rows appended."""
    model = model_ops.load_stored(spark, tables_dir, "HSP")
    return backfill_ops.backfill(
        spark, tbl.survey_responses(spark, tables_dir), new_store(spark, tables_dir), model, first, last, tag
    )


class _StopForRestart(RuntimeError):
    pass


def publish_restart_safe(
    spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, run_ts=None, tag: str = DEFAULT_TAG,
) -> DataFrame:
    """The daily publish stopped at every step boundary in turn and restarted until it finishes;
    returns the whole predictions table afterwards."""
    store = new_store(spark, tables_dir)
    model = model_ops.load_stored(spark, tables_dir, "HSP")
    responses = tbl.survey_responses(spark, tables_dir)
    run_ts = run_ts or default_run_ts(as_of)
    for stop_at in ("scored", "staged", "before_append", "appended", None):
        def hook(step, stop_at=stop_at):
            if step == stop_at:
                raise _StopForRestart(step)

        try:
            pub.score_and_publish(spark, responses, store, model, as_of, run_ts, tag, hook=hook)
        except _StopForRestart:
            continue
    return store.read(spark)


def export_delimited(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the predictions table as pipe-delimited text with a header and read it back."""
    folder = storage.new_folder(spark, "export")
    delimited.write_delimited(tbl.prediction_history(spark, tables_dir), folder)
    return delimited.read_delimited(spark, folder, tbl.PREDICTIONS)


def run_etl_task(spark: SparkSession, tables_dir: str, step: str = "BATCH_DATA", site: str = "MLA", as_of=DEFAULT_AS_OF) -> DataFrame:
    """Entry point of the data steps: extract the scoring batch or build the training set."""
    return etl.run_task(spark, tables_dir, step, site, as_of)
