"""Reference SQL for the jobs whose result can be stated relationally.

Each constant is a stand-alone query over views named after the stored tables
(``audio_files``, ``clip_frames``, ...). They state what a job returns in the
plainest possible way (windows over whole tables, no tuning) and are evaluated
by an embedded SQL engine in the test suite to check the Spark jobs.
"""

from __future__ import annotations

# Current delivery per path, then the name rules of the catalog.
_CATALOG_CTE = r"""
cur AS (
  SELECT path, file_id, modified_at FROM (
    SELECT path, file_id, modified_at,
           row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, file_id DESC) AS rn
    FROM audio_files)
  WHERE rn = 1
),
named AS (
  SELECT path, file_id, modified_at,
         string_split(path, '/')[-1] AS base,
         string_split(path, '/')[-2] AS parent,
         CASE WHEN starts_with(path, 'data/CODED/') THEN 'CODED' ELSE 'KEYWORD' END AS dataset
  FROM cur
  WHERE (starts_with(path, 'data/CODED/') OR starts_with(path, 'data/KEYWORD/')) AND ends_with(path, '.wav')
),
parsed AS (
  SELECT *,
    regexp_matches(base, '([0-9]{2})-([0-9]{2})-([0-9]{2})-([0-9]{2})-([0-9]{2})-([0-9]{2})-([0-9]{2})\.wav') AS coded_ok,
    regexp_extract(base, '([0-9]{2})-([0-9]{2})-([0-9]{2})-([0-9]{2})-([0-9]{2})-([0-9]{2})-([0-9]{2})\.wav', 3) AS code,
    regexp_extract(base, '([0-9]{2})-([0-9]{2})-([0-9]{2})-([0-9]{2})-([0-9]{2})-([0-9]{2})-([0-9]{2})\.wav', 7) AS actor,
    CASE WHEN contains(lower(base), 'angry') THEN 'angry'
         WHEN contains(lower(base), 'disgust') THEN 'disgust'
         WHEN contains(lower(base), 'fear') THEN 'fearful'
         WHEN contains(lower(base), 'happy') THEN 'happy'
         WHEN contains(lower(base), 'neutral') THEN 'neutral'
         WHEN contains(lower(base), 'ps') THEN 'surprised'
         WHEN contains(lower(base), 'sad') THEN 'sad' END AS kw
  FROM named
),
catalog AS (
  SELECT substr(path, 6, length(path) - 9) AS clip_id, path, dataset,
         CASE WHEN dataset = 'CODED' THEN 'Actor_' || actor ELSE parent END AS speaker,
         CASE WHEN dataset = 'CODED' THEN
           CASE code WHEN '01' THEN 'neutral' WHEN '02' THEN 'calm' WHEN '03' THEN 'happy' WHEN '04' THEN 'sad'
                     WHEN '05' THEN 'angry' WHEN '06' THEN 'fearful' WHEN '07' THEN 'disgust' WHEN '08' THEN 'surprised' END
         ELSE kw END AS emotion,
         file_id, modified_at
  FROM parsed
  WHERE (dataset = 'CODED' AND coded_ok) OR (dataset = 'KEYWORD' AND kw IS NOT NULL)
)"""

_SPLITS_CTE = _CATALOG_CTE + r""",
labelled AS (SELECT * FROM catalog WHERE emotion IS NOT NULL),
dict AS (SELECT emotion, (row_number() OVER (ORDER BY emotion) - 1)::INT AS label
         FROM (SELECT DISTINCT emotion FROM labelled)),
spk AS (
  SELECT dataset, speaker,
         row_number() OVER (PARTITION BY dataset ORDER BY md5('42:' || dataset || ':' || speaker), speaker) AS rk,
         count(*) OVER (PARTITION BY dataset) AS n
  FROM (SELECT DISTINCT dataset, speaker FROM labelled)
),
spk_split AS (
  SELECT dataset, speaker, n, s.split, n = 1 AS leaky
  FROM spk, (VALUES ('train'), ('val'), ('test')) AS s(split)
  WHERE (n = 1) OR s.split = CASE
        WHEN rk <= ((3 * n + 9) // 10 + 1) // 2 THEN 'test'
        WHEN rk <= (3 * n + 9) // 10 THEN 'val' ELSE 'train' END
),
splits AS (
  SELECT l.clip_id, l.path, l.dataset, l.speaker, l.emotion, d.label, s.split,
         md5('42:' || s.split || ':' || l.clip_id) AS shuffle_key, s.leaky
  FROM labelled l JOIN dict d USING (emotion) JOIN spk_split s USING (dataset, speaker)
)"""

CATALOG_SQL = "WITH " + _CATALOG_CTE + "\nSELECT clip_id, path, dataset, speaker, emotion FROM catalog"

CATALOG_WITH_DELIVERY_SQL = "WITH " + _CATALOG_CTE + "\nSELECT * FROM catalog"

SPLITS_SQL = "WITH " + _SPLITS_CTE + "\nSELECT * FROM splits"

IMAGE_MANIFEST_SQL = "WITH " + _SPLITS_CTE + r"""
SELECT split, clip_id,
       'features/specs/' || regexp_replace(string_split(path, '/')[-1], '\.wav$', '') || '.png' AS filepath, label
FROM splits WHERE split IN ('train', 'val')"""

SPLIT_SUMMARY_SQL = "WITH " + _SPLITS_CTE + """
SELECT dataset, split, emotion, count(*) AS clips, count(DISTINCT speaker) AS speakers
FROM splits GROUP BY ALL"""

SPEAKER_INVENTORY_SQL = "WITH " + _SPLITS_CTE + """
SELECT l.dataset, l.speaker, count(*) AS clips, count(DISTINCT l.emotion) AS emotions,
       CASE WHEN any_value(s.n) = 1 THEN 'all' ELSE any_value(s.split) END AS split,
       any_value(s.n) AS dataset_speakers, any_value(s.n) < 4 AS too_few
FROM labelled l JOIN (SELECT DISTINCT dataset, speaker, n, CASE WHEN n = 1 THEN 'all' ELSE split END AS split FROM spk_split) s
  USING (dataset, speaker)
GROUP BY ALL"""

# ---------------------------------------------------------------- model scores

_SCORES_CTE = r"""
kept AS (
  SELECT * FROM (
    SELECT s.*, row_number() OVER (PARTITION BY run_id, clip_id ORDER BY scored_at DESC, score_id DESC) AS rn
    FROM model_scores s)
  WHERE rn = 1
),
latest AS (
  SELECT k.run_id, k.clip_id, k.score_id, k.label, k.logits
  FROM kept k JOIN train_runs r USING (run_id)
  WHERE k.label IS NOT NULL AND len(k.logits) = r.n_classes
    AND len(list_filter(k.logits, lambda x: isnan(x))) = 0
),
preds AS (
  SELECT run_id, clip_id, label,
         (list_position(logits, list_max(logits)) - 1)::INT AS prediction,
         (list_position(logits, list_max(logits)) - 1) = label AS correct
  FROM latest
),
classes AS (
  SELECT DISTINCT run_id, c FROM (SELECT run_id, label AS c FROM preds UNION ALL SELECT run_id, prediction FROM preds)
),
confusion AS (
  SELECT a.run_id, a.c AS actual, b.c AS predicted,
         (SELECT count(*) FROM preds p WHERE p.run_id = a.run_id AND p.label = a.c AND p.prediction = b.c) AS count
  FROM classes a JOIN classes b USING (run_id)
),
report AS (
  SELECT run_id, class, support,
         CASE WHEN npred = 0 THEN 0.0 ELSE hits / npred END AS precision,
         CASE WHEN support = 0 THEN 0.0 ELSE hits / support END AS recall
  FROM (
    SELECT run_id, actual AS class,
           (SELECT sum(count) FROM confusion c2 WHERE c2.run_id = c.run_id AND c2.actual = c.actual)::BIGINT AS support,
           (SELECT sum(count) FROM confusion c2 WHERE c2.run_id = c.run_id AND c2.predicted = c.actual)::DOUBLE AS npred,
           count::DOUBLE AS hits
    FROM confusion c WHERE actual = predicted)
),
report_f1 AS (
  SELECT run_id, class, precision, recall,
         CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1, support
  FROM report
),
averages AS (
  SELECT run_id, avg(precision) AS macro_precision, avg(recall) AS macro_recall, avg(f1) AS macro_f1,
         sum(precision * support) / sum(support) AS weighted_precision,
         sum(recall * support) / sum(support) AS weighted_recall,
         sum(f1 * support) / sum(support) AS weighted_f1
  FROM report_f1 GROUP BY run_id
),
acc AS (
  SELECT p.run_id, r.model, count(*) AS rows, sum(correct::INT)::BIGINT AS correct, sum(correct::INT) / count(*) AS accuracy
  FROM preds p LEFT JOIN train_runs r USING (run_id) GROUP BY ALL
)"""

LATEST_SCORES_SQL = "WITH " + _SCORES_CTE + "\nSELECT * FROM latest"
PREDICT_CLASS_SQL = "WITH " + _SCORES_CTE + "\nSELECT * FROM preds"
ACCURACY_SQL = "WITH " + _SCORES_CTE + "\nSELECT * FROM acc"
CONFUSION_MATRIX_SQL = "WITH " + _SCORES_CTE + "\nSELECT run_id, actual, predicted, count::BIGINT AS count FROM confusion"
CLASSIFICATION_REPORT_SQL = "WITH " + _SCORES_CTE + "\nSELECT * FROM report_f1"
REPORT_AVERAGES_SQL = "WITH " + _SCORES_CTE + "\nSELECT * FROM averages"
CROSS_ENTROPY_SQL = "WITH " + _SCORES_CTE + r"""
SELECT run_id, count(*) AS rows,
       avg(ln(list_sum(list_transform(logits, lambda x: exp(x)))) - logits[label + 1]) AS loss
FROM latest GROUP BY run_id"""
COMPARE_MODELS_SQL = "WITH " + _SCORES_CTE + """
SELECT a.run_id, a.model, a.accuracy, v.macro_f1 AS f1_macro FROM acc a JOIN averages v USING (run_id)"""
TOP_CONFUSIONS_SQL = "WITH " + _SCORES_CTE + """
SELECT run_id, rank::INT AS rank, actual, predicted, count::BIGINT AS count FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY count DESC, actual, predicted) AS rank
  FROM confusion WHERE actual <> predicted AND count > 0)
WHERE rank <= 3"""
PER_SPEAKER_ACCURACY_SQL = "WITH " + _CATALOG_CTE + "," + _SCORES_CTE + """
SELECT p.run_id, c.dataset, c.speaker, count(*) AS rows, avg(p.correct::INT) AS accuracy
FROM preds p JOIN catalog c USING (clip_id) GROUP BY ALL"""

# ---------------------------------------------------------------- training history

EPOCH_LOSS_SQL = """
WITH top AS (SELECT run_id, epoch, max(attempt) AS attempt FROM batch_losses GROUP BY ALL)
SELECT run_id, epoch, attempt, count(*) AS batches, sum(batch_rows)::BIGINT AS examples,
       avg(loss) AS train_loss, sum(loss * batch_rows) / sum(batch_rows) AS weighted_loss
FROM batch_losses JOIN top USING (run_id, epoch, attempt) GROUP BY ALL"""

_HISTORY_CTE = """
hist AS (
  SELECT m.run_id, r.model, m.epoch, m.train_loss, m.val_accuracy, m.logged_at, t.times >= 2 AS restarted
  FROM (SELECT *, row_number() OVER (PARTITION BY run_id, epoch ORDER BY logged_at DESC) AS rn FROM epoch_metrics) m
  JOIN (SELECT run_id, epoch, count(DISTINCT logged_at) AS times FROM epoch_metrics GROUP BY ALL) t USING (run_id, epoch)
  LEFT JOIN train_runs r USING (run_id)
  WHERE m.rn = 1
),
best AS (
  SELECT run_id, model, epoch::INT AS best_epoch, val_accuracy AS best_accuracy FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY val_accuracy DESC, epoch) AS rn
    FROM hist WHERE val_accuracy > 0)
  WHERE rn = 1
)"""

CLEAN_EPOCH_METRICS_SQL = "WITH " + _HISTORY_CTE + "\nSELECT * FROM hist"
CHECKPOINT_EPOCHS_SQL = "WITH " + _HISTORY_CTE + """
SELECT run_id, epoch, val_accuracy, best_before,
       val_accuracy IS NOT NULL AND val_accuracy > best_before AS saved
FROM (SELECT *, coalesce(max(val_accuracy) OVER (PARTITION BY run_id ORDER BY epoch
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) AS best_before FROM hist)"""
BEST_EPOCH_SQL = "WITH " + _HISTORY_CTE + "\nSELECT * FROM best"
LEARNING_CURVE_SQL = "WITH " + _HISTORY_CTE + """
SELECT model, epoch, count(*) AS runs, avg(val_accuracy) AS mean_accuracy,
       CASE WHEN bool_or(isnan(train_loss)) THEN 'NaN'::DOUBLE ELSE avg(train_loss) END AS mean_loss
FROM hist GROUP BY ALL"""
RUN_SUMMARY_SQL = "WITH " + _HISTORY_CTE + """,
loss AS (""" + EPOCH_LOSS_SQL + """),
per_run AS (
  SELECT run_id, any_value(model) AS model, count(DISTINCT epoch) AS epochs, bool_or(restarted) AS restarted_epoch,
         max(epoch) AS last_epoch
  FROM hist GROUP BY run_id
)
SELECT p.run_id, p.model, p.epochs, r.epochs AS planned, p.epochs = r.epochs AS complete,
       p.restarted_epoch OR coalesce((SELECT max(attempt) > 0 FROM batch_losses b WHERE b.run_id = p.run_id), false) AS restarted,
       b.best_epoch, b.best_accuracy, p.last_epoch::INT AS last_epoch,
       h.val_accuracy AS last_accuracy, l.train_loss AS last_loss
FROM per_run p
LEFT JOIN train_runs r USING (run_id)
LEFT JOIN best b USING (run_id)
LEFT JOIN hist h ON h.run_id = p.run_id AND h.epoch = p.last_epoch
LEFT JOIN loss l ON l.run_id = p.run_id AND l.epoch = p.last_epoch"""

# ---------------------------------------------------------------- corpus hygiene

_CURRENT_CONTENT_CTE = """
cur_files AS (
  SELECT path, content, octet_length(content) AS length, md5(content) AS content_md5 FROM (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, file_id DESC) AS rn FROM audio_files)
  WHERE rn = 1 AND octet_length(content) > 0
)"""

REFRESH_CATALOG_SQL = CATALOG_WITH_DELIVERY_SQL

DUPLICATE_AUDIO_SQL = "WITH " + _CURRENT_CONTENT_CTE + """
SELECT path, content_md5, length::BIGINT AS length, count(*) OVER (PARTITION BY content) AS group_size,
       path = min(path) OVER (PARTITION BY content) AS keeper
FROM cur_files
QUALIFY count(*) OVER (PARTITION BY content) >= 2"""

BASENAME_COLLISIONS_SQL = "WITH " + _CATALOG_CTE + r""",
stems AS (SELECT clip_id, regexp_replace(string_split(path, '/')[-1], '\.wav$', '') AS stem FROM catalog)
SELECT clip_id, stem, count(*) OVER (PARTITION BY stem) AS sharing FROM stems
QUALIFY count(*) OVER (PARTITION BY stem) >= 2"""

CONTENT_LEAKAGE_SQL = "WITH " + _SPLITS_CTE + "," + _CURRENT_CONTENT_CTE + """,
rows AS (SELECT s.clip_id, s.split, f.content, f.content_md5 FROM splits s JOIN cur_files f USING (path)),
groups AS (SELECT content, array_to_string(list_sort(list_distinct(list(split))), ',') AS splits,
                  count(DISTINCT split) AS n FROM rows GROUP BY content)
SELECT r.clip_id, r.split, r.content_md5, g.splits FROM rows r JOIN groups g USING (content) WHERE g.n >= 2"""

MISSING_ARTIFACTS_SQL = "WITH " + _CATALOG_CTE + """,
ids AS (SELECT clip_id FROM catalog UNION SELECT clip_id FROM clip_frames UNION SELECT clip_id FROM spec_images),
flags AS (
  SELECT i.clip_id,
         i.clip_id IN (SELECT clip_id FROM catalog) AS in_catalog,
         i.clip_id IN (SELECT clip_id FROM clip_frames) AS has_frames,
         i.clip_id IN (SELECT clip_id FROM spec_images) AS has_image,
         (SELECT count(*) FROM clip_frames f WHERE f.clip_id = i.clip_id) AS frame_rows
  FROM ids i)
SELECT * FROM flags WHERE NOT (in_catalog AND has_frames AND has_image)"""

# ---------------------------------------------------------------- stored feature sequences

_PROFILE_CTE = """
dist AS (SELECT clip_id, frame, "values", count(*) AS copies FROM clip_frames GROUP BY ALL),
profile AS (
  SELECT clip_id, sum(copies)::BIGINT AS rows, count(DISTINCT frame) AS frames,
         (sum(copies) - count(*))::BIGINT AS duplicate_rows,
         min(len("values"))::INT AS min_width, max(len("values"))::INT AS max_width,
         sum(copies * len(list_filter("values", lambda x: isnan(x))))::BIGINT AS nan_values,
         (max(frame) + 1 - count(DISTINCT frame))::BIGINT AS gaps,
         count(*) > count(DISTINCT frame) AS conflicting,
         min(frame) >= 0 AS nonneg
  FROM dist GROUP BY clip_id
)"""

FEATURE_VALIDATION_SQL = "WITH " + _PROFILE_CTE + """
SELECT clip_id, rows, frames, duplicate_rows, min_width, max_width, nan_values, gaps,
       min_width = 60 AND max_width = 60 AND nan_values = 0 AND gaps = 0 AND NOT conflicting AS ok
FROM profile"""

FEATURE_CHANNEL_STATS_SQL = "WITH " + _SPLITS_CTE + "," + _PROFILE_CTE + """,
accepted AS (
  SELECT clip_id FROM profile
  WHERE min_width = 60 AND max_width = 60 AND nan_values = 0 AND gaps = 0 AND NOT conflicting AND nonneg
    AND clip_id IN (SELECT clip_id FROM splits WHERE split = 'train')
),
vals AS (SELECT unnest(generate_series(0, 59)) AS channel, unnest("values") AS v FROM dist WHERE clip_id IN (SELECT clip_id FROM accepted))
SELECT channel::INT AS channel, count(*) AS frames, avg(v) AS mean, stddev_pop(v) AS std FROM vals GROUP BY channel"""

ACOUSTIC_DROPPED_SQL = "WITH " + _SPLITS_CTE + "," + _PROFILE_CTE + """
SELECT split, count(*) AS dropped FROM splits
WHERE clip_id NOT IN (SELECT clip_id FROM profile
                      WHERE min_width = 60 AND max_width = 60 AND nan_values = 0 AND gaps = 0 AND NOT conflicting AND nonneg)
GROUP BY split"""

ASSIGN_BATCHES_SQL = "WITH " + _SPLITS_CTE + "," + _PROFILE_CTE + """,
ex AS (
  SELECT split, clip_id FROM splits
  WHERE split IN ('train', 'val') AND clip_id IN (
    SELECT clip_id FROM profile
    WHERE min_width = 60 AND max_width = 60 AND nan_values = 0 AND gaps = 0 AND NOT conflicting AND nonneg)
),
ranked AS (
  SELECT split, clip_id,
         row_number() OVER (PARTITION BY split ORDER BY CASE WHEN split = 'train' THEN md5('42:1:' || clip_id) ELSE clip_id END, clip_id) - 1 AS position
  FROM ex)
SELECT split, clip_id, (position // 32)::INT AS batch, position::BIGINT AS position FROM ranked"""

_ACCEPTED_CLIPS = """
accepted AS (
  SELECT clip_id, frames::INT AS n_frames FROM profile
  WHERE min_width = 60 AND max_width = 60 AND nan_values = 0 AND gaps = 0 AND NOT conflicting AND nonneg
),
head AS (
  SELECT a.clip_id, a.n_frames, list(d."values" ORDER BY d.frame) AS kept
  FROM accepted a JOIN dist d USING (clip_id) WHERE d.frame < 200 GROUP BY a.clip_id, a.n_frames
)"""

LOAD_FEATURE_SEQUENCES_SQL = "WITH " + _PROFILE_CTE + "," + _ACCEPTED_CLIPS + """
SELECT clip_id, n_frames,
       list_concat(kept, list_transform(range(200 - len(kept)), lambda i: list_transform(range(60), lambda j: 0.0::FLOAT))) AS features
FROM head"""

MEAN_POOL_SQL = "WITH " + _PROFILE_CTE + "," + _ACCEPTED_CLIPS + """,
cells AS (
  SELECT h.clip_id, u.channel, sum(u.v::DOUBLE) AS total
  FROM head h, LATERAL (SELECT unnest(generate_series(0, 59)) AS channel, unnest(f) AS v FROM (SELECT unnest(h.kept) AS f)) u
  GROUP BY h.clip_id, u.channel
)
SELECT clip_id, list(total / 200 ORDER BY channel) AS pooled FROM cells GROUP BY clip_id"""


def _derivative_sql(weight: str, out: str) -> str:
    """Savitzky-Golay derivative over k = -4..4 with the given weight expression of k; edges copy the nearest inner frame."""
    return "WITH " + _PROFILE_CTE + """,
clips AS (
  SELECT clip_id, frames AS n FROM profile
  WHERE min_width = 60 AND max_width = 60 AND gaps = 0 AND NOT conflicting AND nonneg AND frames >= 9
),
x AS (SELECT d.clip_id, d.frame, c.n, d."values"[1:13] AS x FROM dist d JOIN clips c USING (clip_id)),
terms AS (
  SELECT a.clip_id, a.frame AS t, k.k, j.j, (""" + weight + """) * b.x[j.j + 1]::DOUBLE AS term
  FROM x a CROSS JOIN range(-4, 5) k(k) CROSS JOIN range(13) j(j)
  JOIN x b ON b.clip_id = a.clip_id AND b.frame = a.frame + k.k
  WHERE a.frame BETWEEN 4 AND a.n - 5
),
inner_frames AS (
  SELECT clip_id, t, list(s ORDER BY j) AS d FROM (SELECT clip_id, t, j, sum(term) AS s FROM terms GROUP BY ALL) GROUP BY clip_id, t
)
SELECT x.clip_id, x.frame::INT AS frame, i.d AS """ + out + """
FROM x JOIN inner_frames i ON i.clip_id = x.clip_id AND i.t = greatest(4, least(x.frame, x.n - 5))"""


DELTA_SQL = _derivative_sql("k.k / 60.0", "delta")
DELTA2_SQL = _derivative_sql("(3 * k.k * k.k - 20) / 462.0", "delta2")

# ---------------------------------------------------------------- stored images and examples

_IMAGES_CTE = r"""
latest_image AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY clip_id ORDER BY created_at DESC) AS rn FROM spec_images)
  WHERE rn = 1
),
valid_images AS (
  SELECT clip_id, height, width, created_at,
         CASE WHEN channels = 1 THEN unhex(regexp_replace(hex(pixels), '(..)', '\1\1\1', 'g')) ELSE pixels END AS pixels
  FROM latest_image WHERE channels IN (1, 3) AND octet_length(pixels) = height * width * channels
),
image_bytes AS (
  SELECT clip_id, height, width, list_transform(regexp_extract_all(hex(pixels), '..'), lambda s: ('0x' || s)::INT) AS b
  FROM valid_images
)"""

LOAD_IMAGES_SQL = "WITH " + _IMAGES_CTE + """
SELECT clip_id, height, width, pixels, created_at FROM valid_images"""

GRAY_TO_RGB_SQL = r"""
SELECT clip_id, created_at, height, width, unhex(regexp_replace(hex(pixels), '(..)', '\1\1\1', 'g')) AS pixels
FROM spec_images WHERE channels = 1 AND octet_length(pixels) = height * width"""

NORMALIZE_CHANNELS_SQL = "WITH " + _IMAGES_CTE + """
SELECT clip_id,
       list_transform(range(3 * 224 * 224), lambda i:
         ((b[(i % 50176) * 3 + i // 50176 + 1] / 255.0 - [0.485, 0.456, 0.406][i // 50176 + 1])
          / [0.229, 0.224, 0.225][i // 50176 + 1])::FLOAT) AS tensor
FROM image_bytes WHERE height = 224 AND width = 224"""

IMAGE_EXAMPLES_SQL = "WITH " + _SPLITS_CTE + "," + _IMAGES_CTE + """
SELECT s.split, s.clip_id, s.label, i.height, i.width, i.pixels FROM splits s JOIN valid_images i USING (clip_id)"""

ACOUSTIC_EXAMPLES_SQL = "WITH " + _SPLITS_CTE + "," + _PROFILE_CTE + "," + _ACCEPTED_CLIPS + """,
sequences AS (
  SELECT clip_id, n_frames,
         list_concat(kept, list_transform(range(200 - len(kept)), lambda i: list_transform(range(60), lambda j: 0.0::FLOAT))) AS features
  FROM head
)
SELECT s.split, s.clip_id, s.label, q.n_frames, q.features FROM splits s JOIN sequences q USING (clip_id)"""

MULTIMODAL_EXAMPLES_SQL = "WITH " + _SPLITS_CTE + "," + _PROFILE_CTE + "," + _ACCEPTED_CLIPS + "," + _IMAGES_CTE + """,
sequences AS (
  SELECT clip_id,
         list_concat(kept, list_transform(range(200 - len(kept)), lambda i: list_transform(range(60), lambda j: 0.0::FLOAT))) AS features
  FROM head
)
SELECT s.split, s.clip_id, s.label, q.features, i.height, i.width, i.pixels
FROM splits s JOIN sequences q USING (clip_id) JOIN valid_images i USING (clip_id)"""

FUSE_EMBEDDINGS_SQL = "WITH " + _PROFILE_CTE + "," + _ACCEPTED_CLIPS + "," + _IMAGES_CTE + """,
cells AS (
  SELECT h.clip_id, u.channel, sum(u.v::DOUBLE) AS total
  FROM head h, LATERAL (SELECT unnest(generate_series(0, 59)) AS channel, unnest(f) AS v FROM (SELECT unnest(h.kept) AS f)) u
  GROUP BY h.clip_id, u.channel
),
pooled AS (SELECT clip_id, list(total / 200 ORDER BY channel) AS a FROM cells GROUP BY clip_id),
rows AS (
  SELECT clip_id, list_transform(range(height), lambda r: list_avg(b[r * width * 3 + 1 : (r + 1) * width * 3]) / 255.0) AS s
  FROM image_bytes
)
SELECT clip_id, (len(a) + len(s))::INT AS dims, list_concat(a, s) AS fused FROM pooled JOIN rows USING (clip_id)"""

# ---------------------------------------------------------------- WAV headers of the current catalogued files


def _le(offset: str, nbytes: int) -> str:
    """Little-endian unsigned integer of ``nbytes`` bytes at byte ``offset`` of the hex string ``h``."""
    parts = " || ".join(f"substr(h, ({offset}) * 2 + {2 * i + 1}, 2)" for i in reversed(range(nbytes)))
    return f"('0x' || {parts})::BIGINT"


_HEADERS_CTE = _CATALOG_CTE + """,
files AS (
  SELECT c.clip_id, c.path, c.file_id, c.dataset, c.emotion, hex(a.content) AS h, octet_length(a.content) AS n
  FROM catalog c JOIN audio_files a USING (file_id)
),
chunks AS (
  SELECT clip_id, 12::BIGINT AS pos, substr(h, 25, 8) AS cid, """ + _le("16", 4) + """ AS size
  FROM files WHERE n >= 20 AND substr(h, 1, 8) = '52494646' AND substr(h, 17, 8) = '57415645'
  UNION ALL
  SELECT c.clip_id, c.pos + 8 + c.size + c.size % 2, substr(f.h, (c.pos + 8 + c.size + c.size % 2) * 2 + 1, 8),
         """ + _le("c.pos + 16 + c.size + c.size % 2", 4).replace("h,", "f.h,") + """
  FROM chunks c JOIN files f USING (clip_id)
  WHERE c.pos + 8 + c.size + c.size % 2 + 8 <= f.n
),
first_data AS (SELECT clip_id, min(pos) AS dpos FROM chunks WHERE cid = '64617461' GROUP BY clip_id),
fmt AS (
  SELECT c.clip_id, arg_max(c.pos, c.pos) AS fpos, arg_max(c.size, c.pos) AS fsize
  FROM chunks c LEFT JOIN first_data d USING (clip_id)
  WHERE c.cid = '666D7420' AND (d.dpos IS NULL OR c.pos < d.dpos) GROUP BY c.clip_id
),
header AS (
  SELECT f.clip_id, f.path, f.file_id, f.dataset, f.emotion, f.n, m.fsize, d.dpos,
         CASE WHEN m.fpos IS NULL THEN NULL ELSE """ + _le("m.fpos + 8", 2) + """ END AS code,
         CASE WHEN m.fpos IS NULL THEN NULL ELSE """ + _le("m.fpos + 10", 2) + """ END AS ch,
         CASE WHEN m.fpos IS NULL THEN NULL ELSE """ + _le("m.fpos + 12", 4) + """ END AS rate,
         CASE WHEN m.fpos IS NULL THEN NULL ELSE """ + _le("m.fpos + 22", 2) + """ END AS bits,
         CASE WHEN d.dpos IS NULL THEN NULL ELSE """ + _le("d.dpos + 4", 4) + """ END AS dsize,
         f.n >= 12 AND substr(f.h, 1, 8) = '52494646' AND substr(f.h, 17, 8) = '57415645' AS riff
  FROM files f LEFT JOIN fmt m USING (clip_id) LEFT JOIN first_data d USING (clip_id)
),
judged AS (
  SELECT *,
    (code = 1 AND bits IN (8, 16, 24, 32)) OR (code = 3 AND bits = 32) AS supported,
    CASE
      WHEN n = 0 THEN 'empty'
      WHEN NOT riff THEN 'not_wav'
      WHEN code IS NULL THEN 'not_wav'
      WHEN fsize < 16 THEN 'truncated'
      WHEN NOT ((code = 1 AND bits IN (8, 16, 24, 32)) OR (code = 3 AND bits = 32)) OR ch < 1 OR rate < 1 THEN 'unsupported_format'
      WHEN dpos IS NULL OR dpos + 8 + dsize > n THEN 'truncated'
    END AS error
  FROM header
),
decoded AS (
  SELECT clip_id, path, file_id, dataset, emotion, error,
         CASE WHEN error IS NULL THEN rate::INT END AS sample_rate,
         CASE WHEN error IS NULL THEN ch::INT END AS channels,
         CASE WHEN error IS NULL THEN bits::INT END AS bits,
         CASE WHEN error IS NULL THEN (dsize // ((bits // 8) * ch))::BIGINT END AS n_samples
  FROM judged
)"""

CORRUPT_FILE_REPORT_SQL = "WITH RECURSIVE " + _HEADERS_CTE + """
SELECT clip_id, path, file_id,
       coalesce(error, CASE WHEN ceil(n_samples * 16000 / sample_rate) < 4096 THEN 'too_short' END) AS reason
FROM decoded
WHERE error IS NOT NULL OR ceil(n_samples * 16000 / sample_rate) < 4096"""

FORMAT_INVENTORY_SQL = "WITH RECURSIVE " + _HEADERS_CTE + """
SELECT dataset, sample_rate, channels, bits, count(*) AS clips, sum(n_samples / sample_rate) AS seconds
FROM decoded WHERE error IS NULL GROUP BY ALL"""

CLIP_DURATIONS_SQL = "WITH RECURSIVE " + _HEADERS_CTE + """
SELECT dataset, emotion, count(*) AS clips, min(n_samples / sample_rate) AS min_seconds,
       max(n_samples / sample_rate) AS max_seconds, avg(n_samples / sample_rate) AS mean_seconds,
       count(*) FILTER (WHERE 1 + floor(ceil(n_samples * 16000 / sample_rate) / 512) > 200) AS frames_over_200
FROM decoded WHERE error IS NULL GROUP BY ALL"""

EMOTION_COVERAGE_SQL = "WITH " + _SPLITS_CTE + """,
grid AS (SELECT DISTINCT dataset, emotion, unnest(['train', 'val', 'test']) AS split FROM splits),
counts AS (SELECT dataset, split, emotion, count(*) AS clips FROM splits GROUP BY ALL)
SELECT g.dataset, g.split, g.emotion, coalesce(c.clips, 0)::BIGINT AS clips
FROM grid g LEFT JOIN counts c USING (dataset, split, emotion)"""

SPEAKER_LEAKAGE_SQL = "WITH " + _SPLITS_CTE + """
SELECT dataset, CASE WHEN dataset = 'KEYWORD' THEN string_split(speaker, '_')[1] ELSE speaker END AS speaker,
       array_to_string(list_sort(list(DISTINCT split)), ',') AS splits, count(*) AS clips, bool_or(leaky) AS leaky
FROM splits GROUP BY 1, 2 HAVING count(DISTINCT split) > 1"""

AMBIGUOUS_LABELS_SQL = "WITH " + _CATALOG_CTE + r""",
spelled AS (SELECT clip_id, emotion, lower(string_split(path, '/')[-1]) AS name FROM catalog WHERE dataset = 'KEYWORD'),
matched AS (
  SELECT *, list_filter(['angry', 'disgust', 'fear', 'happy', 'neutral', 'ps', 'sad'], lambda w: contains(name, w)) AS words,
         CASE WHEN contains(name, '_') THEN regexp_replace(string_split(name, '_')[-1], '\.wav$', '') END AS field
  FROM spelled),
stated AS (
  SELECT *, CASE WHEN field = 'fear' THEN 'fearful' WHEN field = 'ps' THEN 'surprised'
                 WHEN field IN ('angry', 'disgust', 'happy', 'neutral', 'sad') THEN field END AS spoken
  FROM matched)
SELECT clip_id, array_to_string(words, ',') AS keywords, emotion, spoken, spoken <> emotion AS mislabelled
FROM stated WHERE len(words) > 1"""

ENSEMBLE_PREDICTIONS_SQL = "WITH " + _SCORES_CTE + """,
class_shares AS (
  SELECT run_id, clip_id, label, len(logits) AS n_classes, unnest(range(len(logits))) AS class,
         unnest(list_transform(logits, lambda x: exp(x) / list_sum(list_transform(logits, lambda y: exp(y))))) AS p
  FROM latest),
mean_shares AS (
  SELECT clip_id, n_classes, class, avg(p) AS p, min(label) AS label, count(*) AS runs FROM class_shares GROUP BY ALL),
top_class AS (
  SELECT * FROM (SELECT *, max(p) OVER (PARTITION BY clip_id, n_classes) AS top FROM mean_shares)
  WHERE p >= top - 1e-12
  QUALIFY row_number() OVER (PARTITION BY clip_id, n_classes ORDER BY class) = 1)
SELECT b.clip_id, b.n_classes::INT AS n_classes, b.runs, b.label, b.class::INT AS prediction, b.top AS confidence,
       (SELECT count(*) FROM latest l JOIN preds q USING (run_id, clip_id)
        WHERE l.clip_id = b.clip_id AND len(l.logits) = b.n_classes AND q.prediction = b.class) AS agreeing
FROM top_class b"""
