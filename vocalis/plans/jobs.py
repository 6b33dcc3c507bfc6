"""Ready-made jobs: each takes a session and the folder holding the stored tables.

These are the entry points a scheduler calls. Each one reads the tables it needs
and composes the operators of :mod:`vocalis.operators`; none collects data to the
driver, so the returned DataFrame can be written, joined or counted at any scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from vocalis.operators import audio as A
from vocalis.operators import catalog as C
from vocalis.operators import classical as CL
from vocalis.operators import embeddings as EM
from vocalis.operators import training as TR
from vocalis.operators import extraction as X
from vocalis.operators import images as I
from vocalis.operators import content as CT
from vocalis.operators import examples as E
from vocalis.operators import sequences as Q
from vocalis.operators.ranking import positions
from vocalis.functions.names import clip_id_of
from vocalis.session import work_dir
from vocalis.sources.files import read_manifest
from vocalis.sources.sinks import write_bucketed, write_csv, write_judged, write_sorted_csv, write_table
from vocalis.sources.catalog_store import CatalogStore
from vocalis.operators import history as H
from vocalis.operators import scores as SC
from vocalis.operators import splits as S
from vocalis.sources.tables import read_table


# Deliveries before this time make up the first state of tables that later deliveries bring up to date.
REFRESH_CUTOFF = "2024-07-01 00:00:00"


# ---------------------------------------------------------------- catalog and splits


def catalog_of(spark: SparkSession, tables: str) -> DataFrame:
    """Labelled catalog of the current audio deliveries (reads paths only, never content)."""
    return C.build_catalog(read_table(spark, tables, "audio_files"))


def splits_of(spark: SparkSession, tables: str) -> DataFrame:
    """Speaker-disjoint train/val/test rows of the catalog."""
    return S.make_splits(catalog_of(spark, tables))


def catalog_job(spark: SparkSession, tables: str) -> DataFrame:
    """Builds the catalog, stores it, and exports it as one CSV (``path,dataset,speaker,emotion``).

    Returns the stored catalog table; the CSV lies in ``catalog.csv`` beside it.
    """
    out = work_dir(spark, "catalog")
    stored = write_table(catalog_of(spark, tables), f"{out}/table")
    write_csv(stored.select("path", "dataset", "speaker", "emotion"), f"{out}/catalog.csv")
    return stored


def splits_job(spark: SparkSession, tables: str) -> DataFrame:
    """Makes the splits, stores them, and exports train, val and test as CSV in shuffle order.

    The CSV export is one range-partitioned sort on ``(split, shuffle_key)``
    written by split: each ``csv/split=<name>`` folder holds part files whose
    rows, read in file-name order, give the whole split in shuffle order. The
    label dictionary is saved beside them as ``label_dictionary``. Returns the
    stored split table.
    """
    out = work_dir(spark, "splits")
    splits = splits_of(spark, tables)
    stored = write_table(splits, f"{out}/table")
    export_splits(stored, out)
    return stored


def export_splits(splits: DataFrame, out: str) -> None:
    """Writes the rows of each split in shuffle order below ``csv``, and the ``label_dictionary``."""
    write_sorted_csv(splits, f"{out}/csv", ["split", "shuffle_key", "clip_id"], by="split")
    write_csv(splits.select("emotion", "label").distinct(), f"{out}/label_dictionary")


MANIFEST = "clip_id string, path string, dataset string, speaker string, emotion string, label int, shuffle_key string, leaky boolean, split string"


def extend_stored_splits(spark: SparkSession, stored: str, catalog: DataFrame, out: str) -> DataFrame:
    """Extends the split whose manifests and dictionary lie at ``stored`` to ``catalog``, and exports the result to ``out``.

    The manifests' paths may use backslashes. A clip is known by its path.
    """
    manifest = read_manifest(spark, f"{stored}/csv", MANIFEST, ("path",)).withColumn("clip_id", clip_id_of(F.col("path")))
    dictionary = read_manifest(spark, f"{stored}/label_dictionary", "emotion string, label int")
    extended = write_table(S.extend_splits(catalog, manifest, dictionary), f"{out}/table")
    export_splits(extended.withColumn("shuffle_key", S.shuffle_key(F.col("split"), F.col("clip_id"))), out)
    return extended


def extend_splits_job(spark: SparkSession, tables: str, before: str = REFRESH_CUTOFF) -> DataFrame:
    """Splits the deliveries made ``before`` a date, then extends that split to all deliveries without moving a speaker."""
    out = work_dir(spark, "extended-splits")
    deliveries = read_table(spark, tables, "audio_files")
    earlier = deliveries.where(F.col("modified_at") < F.lit(before).cast("timestamp_ntz"))
    export_splits(write_table(S.make_splits(C.build_catalog(earlier)), f"{out}/stored/table"), f"{out}/stored")
    return extend_stored_splits(spark, f"{out}/stored", C.build_catalog(deliveries), f"{out}/extended")


def image_manifest_job(spark: SparkSession, tables: str) -> DataFrame:
    """Spectrogram file paths and labels for image training; one CSV folder per split (``filepath,label``)."""
    out = work_dir(spark, "image-manifest")
    stored = write_table(S.image_manifest(splits_of(spark, tables)), f"{out}/table")
    write_csv(stored.select("split", "filepath", "label"), f"{out}/csv", by="split")
    return stored


def split_summary_job(spark: SparkSession, tables: str) -> DataFrame:
    """Clips and speakers per dataset, split and emotion."""
    return S.split_summary(splits_of(spark, tables))


def emotion_coverage_job(spark: SparkSession, tables: str) -> DataFrame:
    """Clips per dataset, split and emotion over the full grid, so missing emotions show as zero."""
    return S.emotion_coverage(splits_of(spark, tables))


def speaker_leakage_job(spark: SparkSession, tables: str) -> DataFrame:
    """Voices whose clips lie in more than one split."""
    return S.speaker_leakage(splits_of(spark, tables))


def speaker_inventory_job(spark: SparkSession, tables: str) -> DataFrame:
    """Speakers per dataset with counts, split and a too-few-speakers flag."""
    return S.speaker_inventory(catalog_of(spark, tables))


# ---------------------------------------------------------------- model scores



def _runs(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "train_runs")


def latest_scores_of(spark: SparkSession, tables: str) -> DataFrame:
    """One valid current score per run and clip."""
    return SC.latest_scores(read_table(spark, tables, "model_scores"), _runs(spark, tables))


def latest_scores_job(spark: SparkSession, tables: str) -> DataFrame:
    """Current scores, judged once and stored: valid rows are returned, invalid ones stay in a quarantine table.

    The quarantine table (``run_id, clip_id, score_id, label, logits, n_classes,
    reason``) lies under ``status=rejected`` beside the returned rows.
    """
    judged = SC.kept_scores(read_table(spark, tables, "model_scores"), _runs(spark, tables))
    good, _ = write_judged(judged.drop("scored_at"), work_dir(spark, "latest-scores"))
    return good.select("run_id", "clip_id", "score_id", "label", "logits")


def score_quarantine_job(spark: SparkSession, tables: str) -> DataFrame:
    """Current scores that are malformed, with the reason."""
    return SC.score_quarantine(read_table(spark, tables, "model_scores"), _runs(spark, tables))


def predict_class_job(spark: SparkSession, tables: str) -> DataFrame:
    """Top-1 prediction of each current score."""
    return SC.predict_class(latest_scores_of(spark, tables))


def accuracy_job(spark: SparkSession, tables: str) -> DataFrame:
    """Share of correct top-1 predictions per run."""
    return SC.accuracy(predict_class_job(spark, tables), _runs(spark, tables))


def confusion_matrix_job(spark: SparkSession, tables: str) -> DataFrame:
    """Actual-by-predicted counts per run, zeros included."""
    return SC.confusion_matrix(predict_class_job(spark, tables))


def classification_report_job(spark: SparkSession, tables: str) -> DataFrame:
    """Precision, recall, F1 and support per run and class."""
    return SC.classification_report(predict_class_job(spark, tables))


def report_averages_job(spark: SparkSession, tables: str) -> DataFrame:
    """Macro and weighted averages of the per-class report per run."""
    return SC.report_averages(classification_report_job(spark, tables))


def cross_entropy_job(spark: SparkSession, tables: str) -> DataFrame:
    """Mean cross-entropy of the current scores per run."""
    return SC.cross_entropy(latest_scores_of(spark, tables))


def compare_models_job(spark: SparkSession, tables: str) -> DataFrame:
    """Accuracy and macro F1 per run."""
    return SC.compare_models(accuracy_job(spark, tables), report_averages_job(spark, tables))


def top_confusions_job(spark: SparkSession, tables: str) -> DataFrame:
    """Three most frequent wrong label-prediction pairs per run."""
    return SC.top_confusions(confusion_matrix_job(spark, tables))


def per_speaker_accuracy_job(spark: SparkSession, tables: str) -> DataFrame:
    """Accuracy per run, dataset and speaker."""
    return SC.per_speaker_accuracy(predict_class_job(spark, tables), catalog_of(spark, tables))


# ---------------------------------------------------------------- training history



def epoch_loss_job(spark: SparkSession, tables: str) -> DataFrame:
    """Training loss per run and epoch from batch losses."""
    return H.epoch_loss(read_table(spark, tables, "batch_losses"))


def clean_epoch_metrics_job(spark: SparkSession, tables: str) -> DataFrame:
    """One current history row per run and epoch."""
    return H.clean_epoch_metrics(read_table(spark, tables, "epoch_metrics"), _runs(spark, tables))


def checkpoint_epochs_job(spark: SparkSession, tables: str) -> DataFrame:
    """Epochs at which each run saves its best checkpoint."""
    return H.checkpoint_epochs(clean_epoch_metrics_job(spark, tables))


def best_epoch_job(spark: SparkSession, tables: str) -> DataFrame:
    """The checkpoint epoch each run keeps."""
    return H.best_epoch(clean_epoch_metrics_job(spark, tables))


def run_summary_job(spark: SparkSession, tables: str) -> DataFrame:
    """One line per neural run."""
    history = clean_epoch_metrics_job(spark, tables)
    batches = read_table(spark, tables, "batch_losses")
    return H.run_summary(history, H.best_epoch(history), H.epoch_loss(batches), batches, _runs(spark, tables))


def learning_curve_job(spark: SparkSession, tables: str) -> DataFrame:
    """Mean validation accuracy and training loss per model and epoch."""
    return H.learning_curve(clean_epoch_metrics_job(spark, tables))


# ---------------------------------------------------------------- catalog upkeep and hygiene



def refresh_catalog_job(spark: SparkSession, tables: str) -> DataFrame:
    """Catalog first built from deliveries before the cutoff, then refreshed with all deliveries.

    The table lives in a fresh folder under the session's checkpoint folder; the
    result is read back from storage, as a downstream reader would see it.
    """
    deliveries = read_table(spark, tables, "audio_files")
    store = CatalogStore(spark, work_dir(spark, "catalog"))
    early = deliveries.where(F.col("modified_at") < F.lit(REFRESH_CUTOFF).cast("timestamp_ntz"))
    store.apply(early, "initial")
    store.apply(deliveries, "all")
    return store.current()


def duplicate_audio_job(spark: SparkSession, tables: str) -> DataFrame:
    """Current files whose bytes equal another current file's."""
    return CT.duplicate_audio(read_table(spark, tables, "audio_files"))


def basename_collisions_job(spark: SparkSession, tables: str) -> DataFrame:
    """Catalog clips whose file stems collide."""
    return CT.basename_collisions(catalog_of(spark, tables))


def content_leakage_job(spark: SparkSession, tables: str) -> DataFrame:
    """Identical recordings that landed in different splits."""
    return CT.content_leakage(splits_of(spark, tables), read_table(spark, tables, "audio_files"))


def missing_artifacts_job(spark: SparkSession, tables: str) -> DataFrame:
    """Clip ids missing from the catalog, the stored frames or the stored images."""
    return CT.missing_artifacts(
        catalog_of(spark, tables), read_table(spark, tables, "clip_frames"), read_table(spark, tables, "spec_images")
    )


# ---------------------------------------------------------------- stored feature sequences


def _frames(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "clip_frames")


def feature_validation_job(spark: SparkSession, tables: str) -> DataFrame:
    """Width, gap, duplicate and NaN checks per stored clip."""
    return Q.feature_validation(_frames(spark, tables))


def feature_quarantine_job(spark: SparkSession, tables: str) -> DataFrame:
    """Stored clips that cannot be loaded, with the reason."""
    return Q.feature_quarantine(_frames(spark, tables))


def sequences_of(spark: SparkSession, tables: str) -> DataFrame:
    """Accepted clips as fixed-length 200 x 60 sequences."""
    return Q.load_feature_sequences(_frames(spark, tables))


def load_feature_sequences_job(spark: SparkSession, tables: str) -> DataFrame:
    """Accepted clips as fixed-length 200 x 60 sequences; rejected clip ids and reasons go to a quarantine table.

    The sequences are stored once and returned from storage; the quarantine
    table lies in ``quarantine`` beside them.
    """
    out = work_dir(spark, "feature-sequences")
    frames = _frames(spark, tables)
    profile = write_table(Q.clip_profile(frames), f"{out}/profile")
    write_table(Q.feature_quarantine(frames, profile=profile), f"{out}/quarantine")
    return write_table(Q.load_feature_sequences(frames, profile=profile), f"{out}/sequences")


def delta_job(spark: SparkSession, tables: str) -> DataFrame:
    """First time derivative of the stored cepstral channels."""
    return Q.delta(_frames(spark, tables))


def delta2_job(spark: SparkSession, tables: str) -> DataFrame:
    """Second time derivative of the stored cepstral channels."""
    return Q.delta2(_frames(spark, tables))


def mean_pool_job(spark: SparkSession, tables: str) -> DataFrame:
    """Time-averaged 60-value vector per clip, padding included."""
    return Q.mean_pool(sequences_of(spark, tables))


def max_pool_job(spark: SparkSession, tables: str) -> DataFrame:
    """Sequences halved by the maximum of frame pairs."""
    return Q.max_pool(sequences_of(spark, tables))


def attention_pool_job(spark: SparkSession, tables: str) -> DataFrame:
    """Softmax-weighted time pooling with fixed scoring weights."""
    return Q.attention_pool(sequences_of(spark, tables))


def feature_channel_stats_job(spark: SparkSession, tables: str) -> DataFrame:
    """Per-channel mean and spread of the training split's frames."""
    train = splits_of(spark, tables).where(F.col("split") == "train").select("clip_id")
    return Q.channel_stats(_frames(spark, tables), train)


# ---------------------------------------------------------------- training examples


def acoustic_examples_of(spark: SparkSession, tables: str) -> DataFrame:
    """Split rows paired with their fixed-length feature sequences."""
    return E.acoustic_examples(splits_of(spark, tables), sequences_of(spark, tables))


def acoustic_dropped_job(spark: SparkSession, tables: str) -> DataFrame:
    """Split rows dropped for missing features, per split."""
    return E.dropped_per_split(splits_of(spark, tables), sequences_of(spark, tables))


def acoustic_examples_job(spark: SparkSession, tables: str) -> DataFrame:
    """Split rows paired with their feature sequences; dropped rows per split go to ``dropped``.

    Splits and sequences are stored once, in buckets of clips, and the pairs are read from there.
    """
    out = work_dir(spark, "acoustic-examples")
    splits = write_bucketed(splits_of(spark, tables), f"{out}/splits", "clip_id")
    sequences = write_bucketed(sequences_of(spark, tables), f"{out}/sequences", "clip_id")
    write_table(E.dropped_per_split(splits, sequences), f"{out}/dropped")
    return E.acoustic_examples(splits, sequences)


def assign_batches_job(spark: SparkSession, tables: str, epoch: int = 1, size: int = 32, seed: int = 42) -> DataFrame:
    """Mini-batches of one epoch: train rows reshuffled by a per-epoch hash, val rows by clip id."""
    examples = acoustic_examples_of(spark, tables).where(F.col("split").isin("train", "val")).select("split", "clip_id")
    key = F.when(
        F.col("split") == "train", F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(str(epoch)), F.col("clip_id")))
    ).otherwise(F.col("clip_id"))
    ranked = positions(examples.withColumn("_key", key), "split", ["_key", "clip_id"])
    return ranked.select("split", "clip_id", F.floor(F.col("position") / size).cast("int").alias("batch"), "position")


# ---------------------------------------------------------------- audio decoding and frame features


def catalog_files_of(spark: SparkSession, tables: str) -> DataFrame:
    return A.catalog_files(read_table(spark, tables, "audio_files"))


def decode_audio_job(spark: SparkSession, tables: str) -> DataFrame:
    """Every catalogued file as a mono waveform at its own rate, or the reason it cannot be decoded."""
    return A.decode_audio(catalog_files_of(spark, tables))


def _headers(spark: SparkSession, tables: str) -> DataFrame:
    """Format and length of every catalogued file, read from the WAV header alone."""
    return A.probe_audio(catalog_files_of(spark, tables))


def corrupt_file_report_job(spark: SparkSession, tables: str) -> DataFrame:
    """Catalogued files that feature extraction would fail on, with the reason.

    Every catalog clip is judged once from its WAV header and stored: the
    quarantine table (the returned rows) lies under ``status=rejected``, and the
    clips that extraction accepts under ``status=accepted``, so the good clips
    continue without the bad ones.
    """
    judged = A.judge_files(_headers(spark, tables))
    out = work_dir(spark, "corrupt-files")
    _, bad = write_judged(judged, out)
    return bad.select("clip_id", "path", "file_id", "reason")


def format_inventory_job(spark: SparkSession, tables: str) -> DataFrame:
    """Decodable files per dataset and audio format, with total seconds."""
    return A.format_inventory(_headers(spark, tables))


def clip_durations_job(spark: SparkSession, tables: str) -> DataFrame:
    """Duration statistics per dataset and emotion."""
    return A.clip_durations(_headers(spark, tables))


def resample_job(spark: SparkSession, tables: str) -> DataFrame:
    """Every decoded clip at 16 kHz."""
    return A.resample(decode_audio_job(spark, tables))


def peak_normalize_job(spark: SparkSession, tables: str) -> DataFrame:
    """Clips decoded at 16 kHz scaled to a peak magnitude of 1."""
    return A.peak_normalize(A.decoded_ok(decode_audio_job(spark, tables)).where(F.col("sample_rate") == A.TARGET_RATE))


def _normalized(spark: SparkSession, tables: str) -> DataFrame:
    return A.normalized_16k(decode_audio_job(spark, tables))


def _resampled(spark: SparkSession, tables: str) -> DataFrame:
    """Every decodable clip of at least 4096 samples at 16 kHz, whatever rate it was recorded at."""
    return A.peak_normalize(resample_job(spark, tables).where(F.col("n_samples") >= A.MIN_SAMPLES))


def rms_energy_job(spark: SparkSession, tables: str) -> DataFrame:
    """Frame RMS energy of each normalised 16 kHz clip."""
    return A.rms_energy(_normalized(spark, tables))


def zero_crossing_rate_job(spark: SparkSession, tables: str) -> DataFrame:
    """Frame zero-crossing rate of each normalised 16 kHz clip."""
    return A.zero_crossing_rate(_normalized(spark, tables))


def mel_spectrogram_job(spark: SparkSession, tables: str) -> DataFrame:
    """Mel-band power and dB per frame of each normalised 16 kHz clip."""
    return A.mel_spectrogram(_normalized(spark, tables))


def mfcc_job(spark: SparkSession, tables: str) -> DataFrame:
    """Thirteen cepstral coefficients per frame."""
    return A.mfcc(_normalized(spark, tables))


def chroma_job(spark: SparkSession, tables: str) -> DataFrame:
    """Pitch-class energies per frame with the clip's tuning estimate."""
    return A.chroma(_resampled(spark, tables))


def spectral_contrast_job(spark: SparkSession, tables: str) -> DataFrame:
    """Octave-band peak-to-valley contrast per frame."""
    return A.spectral_contrast(_resampled(spark, tables))


def spectrogram_grey_image_job(spark: SparkSession, tables: str) -> DataFrame:
    """Each clip's dB mel spectrogram quantised to an 8-bit image."""
    return A.spectrogram_grey_image(_normalized(spark, tables))


def extract_acoustic_job(spark: SparkSession, tables: str) -> DataFrame:
    """200 x 60 acoustic feature sequences of every catalogued recording, stored as Parquet and read back.

    Clips that cannot be extracted keep a row with ``error`` set, so the stored
    table accounts for every catalogued clip.
    """
    return write_table(X.extract_acoustic(catalog_files_of(spark, tables)), work_dir(spark, "acoustic-features"))


def extraction_drift_job(spark: SparkSession, tables: str) -> DataFrame:
    """Per clip, the difference between stored frames and a fresh extraction of the clip's current audio."""
    fresh = write_table(X.extract_acoustic(catalog_files_of(spark, tables)), work_dir(spark, "fresh-features"))
    return Q.extraction_drift(_frames(spark, tables), fresh)


def spectrogram_images_job(spark: SparkSession, tables: str) -> DataFrame:
    """224 x 224 RGB spectrogram images of every catalogued recording, stored as Parquet and read back."""
    rendered = X.spectrogram_images(catalog_files_of(spark, tables)).withColumn(
        "created_at", F.current_timestamp().cast("timestamp_ntz")
    )
    return write_table(rendered, work_dir(spark, "spectrogram-images"))


# ---------------------------------------------------------------- stored images


def _images(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "spec_images")


def images_of(spark: SparkSession, tables: str) -> DataFrame:
    """Latest valid rendering of each clip as a three-channel image."""
    return I.load_images(_images(spark, tables))


def load_images_job(spark: SparkSession, tables: str) -> DataFrame:
    """Latest valid rendering of each clip as a three-channel image; invalid latest renderings are quarantined.

    The latest rendering per clip is judged once and stored; valid ones are
    returned in three channels, and the quarantine table (with ``reason``) lies
    under ``status=rejected``.
    """
    good, _ = write_judged(I.latest_renderings(_images(spark, tables)), work_dir(spark, "images"))
    return I.to_three_channels(good)


def refresh_images(deliveries: DataFrame, images: DataFrame, out: str) -> DataFrame:
    """Brings stored ``images`` up to date with the delivered recordings, rendering only what is missing or stale.

    The refreshed store lies in ``<out>/images``; refreshing it again keeps every clip. Returns
    ``clip_id, action, file_id, pixels`` for every clip that is wanted or was stored.
    """
    judged = A.judge_files(A.probe_audio(A.catalog_files(deliveries))).where("reason is null").select("clip_id")
    wanted = C.build_catalog(deliveries, with_delivery=True).join(judged, "clip_id", "left_semi")
    plan = write_table(I.plan_refresh(wanted.select("clip_id", "file_id", "modified_at"), images), f"{out}/plan")
    kept = I.load_images(images).join(plan.where("action = 'kept'"), "clip_id")
    stale = plan.where("action in ('added', 'replaced')")
    rendered = X.spectrogram_images(A.catalog_files(deliveries).join(stale, "clip_id", "left_semi")).join(stale, "clip_id")
    # A delivery may be stamped later than this machine's clock.
    now = F.greatest(F.current_timestamp().cast("timestamp_ntz"), F.col("modified_at").cast("timestamp_ntz"))
    columns = ["clip_id", "height", "width", "channels", "pixels", "created_at", "action", "file_id"]
    both = kept.withColumn("channels", F.lit(3)).select(*columns).unionByName(
        rendered.withColumn("created_at", now.cast(images.schema["created_at"].dataType)).select(*columns)
    )
    result = ["clip_id", "action", "file_id", "pixels"]
    removed = plan.where("action = 'removed'").withColumn("pixels", F.lit(None).cast("binary"))
    return write_table(both, f"{out}/images").select(*result).unionByName(removed.select(*result))


def refresh_images_job(spark: SparkSession, tables: str) -> DataFrame:
    """The stored spectrogram images brought up to date with the corpus."""
    return refresh_images(read_table(spark, tables, "audio_files"), _images(spark, tables), work_dir(spark, "refreshed-images"))


def image_quarantine_job(spark: SparkSession, tables: str) -> DataFrame:
    """Clips whose latest rendering is invalid."""
    return I.image_quarantine(_images(spark, tables))


def gray_to_rgb_job(spark: SparkSession, tables: str) -> DataFrame:
    """Single-channel stored renderings copied into three channels."""
    return I.gray_to_rgb(_images(spark, tables))


def resize_images_job(spark: SparkSession, tables: str) -> DataFrame:
    """Latest valid images resized to 224 x 224 with antialiasing."""
    return I.resize_images(images_of(spark, tables))


def pixel_vectors_job(spark: SparkSession, tables: str) -> DataFrame:
    """12,288-value pixel vectors in [0, 1] for classical models."""
    return I.pixel_vectors(images_of(spark, tables))


def normalize_channels_job(spark: SparkSession, tables: str) -> DataFrame:
    """Channel-first normalised network input of 224 x 224 images."""
    return I.normalize_channels(images_of(spark, tables))


def image_examples_job(spark: SparkSession, tables: str) -> DataFrame:
    """Split rows paired with their latest valid image; dropped rows per split go to ``dropped``.

    Splits and images are stored once, in buckets of clips, and the pairs are read from there.
    """
    out = work_dir(spark, "image-examples")
    splits = write_bucketed(splits_of(spark, tables), f"{out}/splits", "clip_id")
    images = write_bucketed(images_of(spark, tables), f"{out}/images", "clip_id")
    write_table(E.dropped_per_split(splits, images), f"{out}/dropped")
    return E.image_examples(splits, images)


def image_dropped_job(spark: SparkSession, tables: str) -> DataFrame:
    """Split rows dropped for missing images, per split."""
    return E.dropped_per_split(splits_of(spark, tables), images_of(spark, tables))


def multimodal_examples_job(spark: SparkSession, tables: str) -> DataFrame:
    """Split rows with both a feature sequence and an image, each stored once in buckets of clips."""
    out = work_dir(spark, "multimodal-examples")
    parts = {"splits": splits_of(spark, tables), "sequences": sequences_of(spark, tables), "images": images_of(spark, tables)}
    return E.multimodal_examples(*[write_bucketed(part, f"{out}/{name}", "clip_id") for name, part in parts.items()])


def fuse_embeddings_job(spark: SparkSession, tables: str) -> DataFrame:
    """Stand-in late fusion: mean-pooled features then image row profiles, per clip."""
    acoustic = mean_pool_job(spark, tables).withColumnRenamed("pooled", "embedding")
    spectral = I.spectral_row_embedding(images_of(spark, tables))
    return E.fuse_embeddings(acoustic, spectral)


# ---------------------------------------------------------------- classical models on pixel vectors


def _pixel_examples(spark: SparkSession, tables: str, out: str) -> DataFrame:
    """Train and val rows with their 64 x 64 pixel vectors, stored once so every fit reads them from storage."""
    splits = splits_of(spark, tables).where(F.col("split").isin("train", "val"))
    examples = CL.vector_examples(I.pixel_vectors(images_of(spark, tables)), splits)
    return write_table(examples, f"{out}/examples")


def compare_estimators(spark: SparkSession, out: str, examples: DataFrame, estimators: dict) -> DataFrame:
    """Fits each named estimator on the train rows of ``examples`` and compares them on the val rows.

    ``examples`` carries ``split, clip_id, label, features``. Stored under
    ``out``: each fitted model (``models/<name>``), the val predictions of every
    model (``predictions``), and per model the confusion matrix and the per-class
    report. Returns ``model, val_rows, accuracy, f1_macro``.
    """
    from functools import reduce

    rows = CL.as_ml_input(examples).drop("features")
    train = rows.where(F.col("split") == "train").persist()
    val = rows.where(F.col("split") == "val")
    scored = []
    for name, fit in estimators.items():
        model = fit(train)
        CL.save_model(model, spark, f"{out}/models/{name}")
        scored.append(CL.predictions(model, val, name))
    preds = write_table(reduce(DataFrame.unionByName, scored), f"{out}/predictions")
    train.unpersist()
    by_model = preds.withColumnRenamed("model", "run_id").withColumn("correct", F.col("label") == F.col("prediction"))
    write_table(SC.confusion_matrix(by_model).withColumnRenamed("run_id", "model"), f"{out}/confusion_matrix")
    report = write_table(SC.classification_report(by_model), f"{out}/classification_report")
    averages = SC.report_averages(report)
    acc = by_model.groupBy("run_id").agg(F.avg(F.col("correct").cast("double")).alias("accuracy"))
    val_rows = val.count()
    names = spark.createDataFrame([(n,) for n in estimators], "run_id string")
    return (
        names.join(acc, "run_id", "left")
        .join(averages, "run_id", "left")
        .select(
            F.col("run_id").alias("model"),
            F.lit(val_rows).cast("long").alias("val_rows"),
            F.coalesce("accuracy", F.lit(0.0)).alias("accuracy"),
            F.coalesce("macro_f1", F.lit(0.0)).alias("f1_macro"),
        )
    )


def evaluate_classical_models_job(spark: SparkSession, tables: str) -> DataFrame:
    """Fits a decision tree, a random forest and a linear SVM on train pixel vectors and compares them on val.

    Stored beside the result: the examples, each fitted model, the val
    predictions, and per model the confusion matrix and the per-class report.
    """
    out = work_dir(spark, "classical-models")
    return compare_estimators(spark, out, _pixel_examples(spark, tables, out), CL.ESTIMATORS)


def model_roundtrip_job(spark: SparkSession, tables: str) -> DataFrame:
    """Fits the decision tree, saves it, loads it in a fresh session and scores val again.

    Both scorings are stored; the result pairs them per val clip, and the two
    predictions agree on every row when saving and loading lose nothing.
    """
    out = work_dir(spark, "model-roundtrip")
    examples = CL.as_ml_input(_pixel_examples(spark, tables, out))
    model = CL.fit_decision_tree(examples.where(F.col("split") == "train"))
    before = write_table(CL.predictions(model, examples.where(F.col("split") == "val"), "decision_tree"), f"{out}/before")
    CL.save_model(model, spark, f"{out}/model")

    fresh = spark.newSession()
    loaded = CL.load_tree(fresh, f"{out}/model")
    val_again = CL.as_ml_input(fresh.read.parquet(f"{out}/examples")).where(F.col("split") == "val")
    CL.predictions(loaded, val_again, "decision_tree").write.mode("overwrite").parquet(f"{out}/after")

    after = spark.read.parquet(f"{out}/after").select("clip_id", F.col("prediction").alias("prediction_after"))
    return before.select("clip_id", "label", F.col("prediction").alias("prediction_before")).join(after, "clip_id")


# ---------------------------------------------------------------- sequence classifier training

HISTORY = "epoch int, train_loss double, val_accuracy double, saved boolean"


def _train(spark: SparkSession, tables: str, out: str, model: str, epochs: int, batch: int, lr: float,
           keep_last: bool = False) -> DataFrame:
    """Trains ``model`` on the acoustic examples stored under ``out``; returns the stored history."""
    examples = write_table(acoustic_examples_of(spark, tables), f"{out}/examples")
    labels = splits_of(spark, tables).agg(F.max("label")).first()[0]
    n_classes = int(labels) + 1 if labels is not None else 1
    train = examples.where(F.col("split") == "train")
    val = examples.where(F.col("split") == "val")
    history, final = TR.fit(train, val, n_classes, f"{out}/checkpoint", epochs=epochs, batch=batch, lr=lr, model=model)
    if not any(h[3] for h in history):
        TR.save_checkpoint(spark, final, f"{out}/checkpoint")
    if keep_last:
        TR.save_checkpoint(spark, final, f"{out}/last")
    return write_table(spark.createDataFrame(history, HISTORY), f"{out}/history")


def _fit_and_report(spark: SparkSession, tables: str, model: str, epochs: int, batch: int, lr: float,
                    report_on: str = "best") -> DataFrame:
    """Trains ``model`` and reports val metrics of the best checkpoint, or of the final weights with ``report_on='last'``."""
    out = work_dir(spark, model)
    history = _train(spark, tables, out, model, epochs, batch, lr, keep_last=report_on == "last")
    source = f"{out}/last" if report_on == "last" else f"{out}/checkpoint"
    preds = write_table(score_checkpoint(spark, out, "val", model, source), f"{out}/val_predictions")
    by_run = preds.select(F.lit(model).alias("run_id"), "clip_id", "label", "prediction",
                          (F.col("label") == F.col("prediction")).alias("correct"))
    write_table(SC.classification_report(by_run), f"{out}/classification_report")
    write_table(SC.confusion_matrix(by_run), f"{out}/confusion_matrix")
    return history


def fit_cnn1d_job(spark: SparkSession, tables: str, epochs: int = 30, batch: int = 32, lr: float = 1e-3,
                  report_on: str = "best") -> DataFrame:
    """Trains the convolutional sequence classifier on train examples, validating on val every epoch.

    Stored beside the returned history: the examples, the history table, the
    checkpoint of the last saved epoch (the final weights when no epoch was
    saved), the val predictions of that checkpoint, its per-class report and its
    confusion matrix.
    """
    return _fit_and_report(spark, tables, "cnn1d", epochs, batch, lr, report_on)


def fit_bilstm_job(spark: SparkSession, tables: str, epochs: int = 30, batch: int = 32, lr: float = 1e-3,
                   report_on: str = "best") -> DataFrame:
    """Trains the bidirectional recurrent sequence classifier; stores the same outputs as :func:`fit_cnn1d_job`."""
    return _fit_and_report(spark, tables, "bilstm", epochs, batch, lr, report_on)


def score_checkpoint(spark: SparkSession, out: str, split: str, model: str = "cnn1d", checkpoint: str | None = None) -> DataFrame:
    """Scores one split of a training folder's stored examples with a stored checkpoint (the best by default)."""
    state = TR.load_checkpoint(spark, checkpoint or f"{out}/checkpoint")
    rows = spark.read.parquet(f"{out}/examples").where(F.col("split") == split)
    return TR.score(rows, state, model).select(F.lit(split).alias("split"), "clip_id", "label", "prediction", "logits")


def score_checkpoint_job(spark: SparkSession, tables: str, split: str = "test") -> DataFrame:
    """Trains the convolutional classifier, reloads its saved best checkpoint from storage and scores ``split``."""
    out = work_dir(spark, "cnn1d-scoring")
    _train(spark, tables, out, "cnn1d", 30, 32, 1e-3)
    return score_checkpoint(spark, out, split)


# ---------------------------------------------------------------- image embeddings and frozen-encoder heads


def tensors_of(spark: SparkSession, tables: str) -> DataFrame:
    """Latest valid images resized to 224 x 224 and normalised channel-first (``clip_id, tensor``)."""
    return I.normalize_channels(I.resize_images(images_of(spark, tables)))


def embed_images_job(spark: SparkSession, tables: str, make_encoder=None) -> DataFrame:
    """Embeds every latest valid image with ``make_encoder``, or with the newest delivered encoder when none is given."""
    if make_encoder is None:
        newest = EM.newest_encoder(read_table(spark, tables, "image_encoders"))
        if newest is None:
            raise ValueError("no image encoder has been delivered, and none was given")
        make_encoder = newest[1]
    return EM.embed_images(tensors_of(spark, tables), make_encoder)


def fit_image_classifier_job(spark: SparkSession, tables: str, make_encoder=None) -> DataFrame:
    """A new class head (multinomial logistic regression) on frozen image embeddings, compared on val.

    The embeddings are stored once; the head, its val predictions, report and
    confusion matrix are stored beside them.
    """
    out = work_dir(spark, "image-classifier")
    splits = splits_of(spark, tables).where(F.col("split").isin("train", "val")).select("split", "clip_id", "label")
    embedded = write_table(embed_images_job(spark, tables, make_encoder), f"{out}/embeddings")
    examples = splits.join(embedded, "clip_id").select(
        "split", "clip_id", "label", F.col("embedding").cast("array<double>").alias("features")
    )
    return compare_estimators(spark, out, write_table(examples, f"{out}/examples"), {"image_head": CL.fit_logistic_head})


def fit_fusion_job(spark: SparkSession, tables: str, make_encoder=None) -> DataFrame:
    """Late fusion: time-mean acoustic features then image embeddings per clip, with a trained class head.

    Both branches are frozen (the acoustic branch is the mean of the stored
    sequences, the spectral branch the image encoder); only the head is fitted.
    """
    out = work_dir(spark, "fusion")
    splits = splits_of(spark, tables).where(F.col("split").isin("train", "val"))
    acoustic = Q.mean_pool(sequences_of(spark, tables)).withColumnRenamed("pooled", "embedding")
    spectral = write_table(embed_images_job(spark, tables, make_encoder), f"{out}/embeddings")
    examples = write_table(EM.fused_examples(splits, acoustic, spectral), f"{out}/examples")
    return compare_estimators(spark, out, examples, {"fusion_head": CL.fit_logistic_head})
