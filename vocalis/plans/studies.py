"""Jobs that ask what a classifier has learned: across speakers, corpora, runs and feature kinds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vocalis.operators import catalog as C
from vocalis.operators import embeddings as EM
from vocalis.operators import extraction as X
from vocalis.operators import images as I
from vocalis.operators import scores as SC
from vocalis.operators import sequences as Q
from vocalis.operators import splits as S
from vocalis.operators.heads import ClassHead, acoustic_summary, fit_head
from vocalis.plans import jobs as J
from vocalis.session import work_dir
from vocalis.sources.sinks import write_table
from vocalis.sources.tables import read_table

HIDDEN_UNITS = 128


def ambiguous_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Clips whose file name holds several emotion keywords."""
    return C.ambiguous_labels(J.catalog_of(spark, tables))


def ensemble_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """One prediction per clip from all runs; the accuracies of the ensemble and of the best run go to ``accuracy``."""
    out = work_dir(spark, "ensemble")
    latest = J.latest_scores_of(spark, tables)
    combined = write_table(SC.ensemble_predictions(latest), f"{out}/predictions")
    right = (F.col("label") == F.col("prediction")).cast("double")
    single = SC.predict_class(latest.withColumn("run_id", F.struct(F.size("logits").alias("n_classes"), "run_id")))
    best = single.groupBy("run_id").agg(F.avg(right).alias("accuracy")).groupBy("run_id.n_classes").agg(F.max("accuracy").alias("best_run"))
    write_table(combined.groupBy("n_classes").agg(F.avg(right).alias("ensemble")).join(best, "n_classes"), f"{out}/accuracy")
    return combined


def cross_validate_speakers(spark: SparkSession, tables: str, folds: int = 5) -> DataFrame:
    """Predicts every labelled clip with a classifier that never heard its speaker; metrics per fold go to ``metrics``."""
    out = work_dir(spark, "cross-validation")
    labelled = J.catalog_of(spark, tables).where("emotion is not null")
    ranked = S.rank_speakers(labelled).select("dataset", "speaker", ((F.col("rank") - 1) % folds).cast("int").alias("fold"))
    clips = labelled.join(F.broadcast(S.label_dictionary(labelled)), "emotion").join(ranked, ["dataset", "speaker"])
    clips = clips.join(acoustic_summary(J.sequences_of(spark, tables)), "clip_id")
    rows = write_table(clips.select("clip_id", "dataset", "speaker", "fold", "label", "features"), f"{out}/clips")
    parts = [fit_head(rows.where(F.col("fold") != k)).predict(rows.where(F.col("fold") == k)) for k in range(folds)]
    predicted = write_table(reduce(DataFrame.unionByName, parts).drop("probability"), f"{out}/predictions")
    by_fold = predicted.where("prediction is not null").select(
        F.col("fold").alias("run_id"), "label", "prediction", (F.col("label") == F.col("prediction")).alias("correct")
    )
    shares = by_fold.groupBy("run_id").agg(F.avg(F.col("correct").cast("double")).alias("accuracy"))
    averages = SC.report_averages(SC.classification_report(by_fold))
    write_table(shares.join(averages, "run_id").select(F.col("run_id").alias("fold"), "accuracy", "macro_f1"), f"{out}/metrics")
    return predicted


def cross_corpus_accuracy(spark: SparkSession, tables: str) -> DataFrame:
    """Accuracy of a classifier fitted on one dataset, on the held-out clips of each dataset."""
    out = work_dir(spark, "cross-corpus")
    clips = J.splits_of(spark, tables).join(acoustic_summary(J.sequences_of(spark, tables)), "clip_id")
    rows = write_table(clips.select("clip_id", "dataset", "split", "label", "features"), f"{out}/clips")
    held_out = rows.where("split <> 'train'").drop("split").dropDuplicates(["clip_id"])
    results = []
    for (name,) in rows.where("split = 'train'").select("dataset").distinct().orderBy("dataset").collect():
        head = fit_head(rows.where((F.col("split") == "train") & (F.col("dataset") == name)))
        results.append(
            head.predict(held_out).groupBy(F.lit(name).alias("train_dataset"), F.col("dataset").alias("test_dataset")).agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_if(~F.col("label").isin(head.classes)).alias("unseen"),
                F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"),
            )
        )
    empty = "train_dataset string, test_dataset string, rows long, unseen long, accuracy double"
    return reduce(DataFrame.unionByName, results) if results else spark.createDataFrame([], empty)


def classify_recordings(spark: SparkSession, tables: str) -> DataFrame:
    """From raw recordings to the emotion of every clip outside the training split, unlabelled clips included.

    The fitted model and its label dictionary are stored beside the features.
    """
    out = work_dir(spark, "classify-recordings")
    catalog = write_table(J.catalog_of(spark, tables), f"{out}/catalog")
    features = write_table(X.extract_acoustic(J.catalog_files_of(spark, tables)), f"{out}/features").where("error is null")
    unlabelled = catalog.where("emotion is null").select("clip_id", F.lit("unlabelled").alias("split"), F.lit(None).cast("int").alias("label"))
    clips = S.make_splits(catalog).select("clip_id", "split", "label").unionByName(unlabelled)
    rows = write_table(clips.join(acoustic_summary(features), "clip_id"), f"{out}/examples")
    head = fit_head(rows.where("split = 'train'"))
    head.save(spark, f"{out}/head")
    dictionary = write_table(S.label_dictionary(catalog), f"{out}/label_dictionary")
    names = F.broadcast(dictionary.withColumnRenamed("label", "prediction"))
    predicted = head.predict(rows.where("split <> 'train'")).join(names, "prediction", "left")
    return predicted.select("clip_id", "split", "label", "prediction", "emotion", "probability")


def _encode(images: DataFrame, encoder_id: int, encoder) -> DataFrame:
    """``clip_id, encoder_id, embedding`` of stored images."""
    # Stored renderings are far smaller than tensors, so they are dealt to all cores before they grow.
    dealt = I.load_images(images).repartition(2 * images.sparkSession.sparkContext.defaultParallelism, "clip_id")
    embedded = EM.embed_images(I.normalize_channels(I.resize_images(dealt)), encoder)
    return embedded.select("clip_id", F.lit(encoder_id).cast("long").alias("encoder_id"), "embedding")


def _encode_by_newest(spark: SparkSession, tables: str, images: DataFrame) -> DataFrame:
    """``clip_id, encoder_id, embedding`` by the newest delivered encoder."""
    newest = EM.newest_encoder(read_table(spark, tables, "image_encoders"))
    if newest is None:
        return spark.createDataFrame([], "clip_id string, encoder_id long, embedding array<float>")
    return _encode(images, *newest)


def _study_splits(spark: SparkSession, tables: str) -> DataFrame:
    """Speaker-disjoint splits of the study clips, which form one dataset."""
    clips = read_table(spark, tables, "study_clips").select(
        "clip_id", F.col("clip_id").alias("path"), F.lit("STUDY").alias("dataset"), "speaker", "emotion"
    )
    return S.make_splits(clips)


def run_image_encoder(spark: SparkSession, tables: str) -> DataFrame:
    """Embeddings of all stored spectrogram images by the newest delivered encoder, stored."""
    images = read_table(spark, tables, "spec_images").unionByName(read_table(spark, tables, "study_images"))
    return write_table(_encode_by_newest(spark, tables, images), work_dir(spark, "image-embeddings"))


def fit_fusion_head(spark: SparkSession, tables: str, steps: tuple[int, ...] = (25, 50)) -> DataFrame:
    """Late fusion with a hidden layer over acoustic and image embeddings, beside each branch alone.

    Every branch is fitted for each number of ``steps`` and keeps the model that validates best.
    Stored beside the result: the fusion model, its val predictions with report and confusion
    matrix, and the clips dropped because a part is missing.
    """
    out = work_dir(spark, "fusion-head")
    splits = write_table(_study_splits(spark, tables).select("clip_id", "split", "label"), f"{out}/splits")
    acoustic = acoustic_summary(Q.load_feature_sequences(read_table(spark, tables, "study_frames"))).withColumnRenamed("features", "acoustic")
    image = _encode_by_newest(spark, tables, read_table(spark, tables, "study_images")).select("clip_id", F.col("embedding").cast("array<double>").alias("image"))
    parts = write_table(splits.join(acoustic, "clip_id", "left").join(image, "clip_id", "left"), f"{out}/parts")
    whole = F.col("acoustic").isNotNull() & F.col("image").isNotNull()
    write_table(parts.where(~whole).groupBy("split").agg(F.count(F.lit(1)).alias("dropped")), f"{out}/dropped")
    rows, results = parts.where(whole), []
    for branch, features in (("acoustic", F.col("acoustic")), ("image", F.col("image")), ("fusion", F.concat("acoustic", "image"))):
        examples = rows.select("clip_id", "split", "label", features.alias("features"))
        train = examples.where("split = 'train'").persist()
        fitted = []
        for count in steps:
            head = fit_head(train, hidden=HIDDEN_UNITS, max_iter=count)
            scored = head.predict(examples.where("split <> 'train'")).withColumn("correct", F.col("label").eqNullSafe(F.col("prediction")))
            shares = {r["split"]: (r["rows"], r["share"]) for r in scored.groupBy("split").agg(
                F.count(F.lit(1)).alias("rows"), F.avg(F.col("correct").cast("double")).alias("share")).collect()}
            fitted.append((*shares.get("val", (0, None)), *shares.get("test", (0, None)), head, scored))
        train.unpersist()
        best = max(fitted, key=lambda f: f[1] or 0.0)
        results.append((branch, *best[:4]))
    best[4].save(spark, f"{out}/fusion")
    val = write_table(best[5].where("split = 'val'").withColumn("run_id", F.lit("fusion")), f"{out}/val_predictions")
    write_table(SC.classification_report(val), f"{out}/classification_report")
    write_table(SC.confusion_matrix(val), f"{out}/confusion_matrix")
    return spark.createDataFrame(results, "branch string, val_rows long, val_accuracy double, test_rows long, test_accuracy double")


def choose_image_encoder(spark: SparkSession, tables: str) -> DataFrame:
    """Fits a spectrogram classifier on every released encoder and marks the one that validates best.

    ``encoder_id, val_rows, val_accuracy, test_rows, test_accuracy, chosen``. Equal accuracies go to the
    later release, then to the larger id; test clips play no part. The chosen classifier is saved with its
    label dictionary and encoder id, and loaded again to write its val predictions, report and confusion matrix.
    """
    out = work_dir(spark, "image-encoders")
    splits = write_table(_study_splits(spark, tables).select("clip_id", "split", "emotion", "label"), f"{out}/splits")
    encoders, images = read_table(spark, tables, "image_encoders"), read_table(spark, tables, "study_images")
    fitted = []
    for release in encoders.select("encoder_id", "released_at").collect():
        number = release["encoder_id"]
        model = encoders.where(F.col("encoder_id") == number).first()["model"]
        embedded = _encode(images, number, EM.shipped_encoder(spark, model)).withColumn("features", F.col("embedding").cast("array<double>"))
        rows = write_table(splits.join(embedded, "clip_id").select("clip_id", "split", "label", "features"), f"{out}/examples-{number}")
        head = fit_head(rows.where("split = 'train'"))
        right = F.col("label").eqNullSafe(F.col("prediction")).cast("double")
        shares = {r["split"]: (r["rows"], r["share"]) for r in head.predict(rows.where("split <> 'train'")).groupBy("split").agg(
            F.count(F.lit(1)).alias("rows"), F.avg(right).alias("share")).collect()}
        val, test = shares.get("val", (0, None)), shares.get("test", (0, None))
        fitted.append(((val[1] or 0.0, release["released_at"], number), (number, *val, *test), head))
    schema = "encoder_id long, val_rows long, val_accuracy double, test_rows long, test_accuracy double, chosen boolean"
    if not fitted:
        return spark.createDataFrame([], schema)
    _, (number, *_), head = max(fitted, key=lambda f: f[0])
    head.save(spark, f"{out}/chosen/head")
    write_table(splits.select("emotion", "label", F.lit(number).alias("encoder_id")).distinct(), f"{out}/chosen/label_dictionary")
    rows = spark.read.parquet(f"{out}/examples-{number}").where("split = 'val'").withColumn("run_id", F.lit(number))
    scored = ClassHead.load(spark, f"{out}/chosen/head").predict(rows)
    val = write_table(scored.withColumn("correct", F.col("label").eqNullSafe(F.col("prediction"))), f"{out}/val_predictions")
    write_table(SC.classification_report(val), f"{out}/classification_report")
    write_table(SC.confusion_matrix(val), f"{out}/confusion_matrix")
    return spark.createDataFrame([(*row, row[0] == number) for _, row, _ in fitted], schema)
