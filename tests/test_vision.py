import numpy as np
from pyspark.sql import functions as F

from quarry.plans.vision import images as I
from quarry.plans.vision import model as M


def _imgs(spark, counts):
    rows, k = [], 0
    for label, n in counts.items():
        for _ in range(n):
            rows.append((k, label, [float((k * 7 + j) % 13) / 13 for j in range(16)]))
            k += 1
    rows.append((k, None, [0.0] * 16))
    return spark.createDataFrame(rows, "vec_id bigint, label int, embedding array<float>")


def test_stratified_split_exact_and_seeded(spark):
    df = _imgs(spark, {0: 10, 3: 7, 5: 1, 9: 23})
    s = I.stratified_split(df, 0.2, 42, buckets=8)
    counts = {r.label: r.n for r in s.filter("split = 'validation'").groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert counts == {0: 2, 3: 1, 9: 5}
    assert s.count() == 41
    again = I.stratified_split(df, 0.2, 42, buckets=64).filter("split = 'validation'").select("vec_id").collect()
    first = s.filter("split = 'validation'").select("vec_id").collect()
    assert sorted(again) == sorted(first)
    other = I.stratified_split(df, 0.2, 7, buckets=8).filter("split = 'validation'").select("vec_id").collect()
    assert len(other) == 8


def test_encode_labels_closes_gaps(spark):
    r = {x.label: x for x in I.encode_labels(_imgs(spark, {2: 1, 5: 1, 30: 1})).collect()}
    assert (r[2].class_index, r[5].class_index, r[30].class_index) == (0, 1, 2)
    assert r[5].one_hot == [0, 1, 0] and r[2].letter == "A"
    idx = spark.createDataFrame([(i,) for i in (0, 8, 9, 23, 24, -1)], "i int")
    assert [x[0] for x in idx.select(I.letter(F.col("i"))).collect()] == ["A", "I", "K", "Y", "Error", "Error"]


def test_classification_report_matches_brute_force(spark):
    t = [0, 0, 1, 1, 2, 2, 2, 3]
    p = [0, 1, 1, 1, 2, 0, 4, 3]
    df = spark.createDataFrame(list(zip(t, p)), "true_label int, predicted int")
    rep = {r.row_name: r for r in M.classification_report(df).collect()}
    classes = sorted(set(t) | set(p))
    f1s, sup = [], []
    for c in classes:
        tp = sum(1 for a, b in zip(t, p) if a == b == c)
        pr = tp / max(1, sum(1 for b in p if b == c)) if c in p else 0.0
        rc = tp / sum(1 for a in t if a == c) if c in t else 0.0
        f1 = 2 * pr * rc / (pr + rc) if pr + rc else 0.0
        r = rep[str(c)]
        assert abs(r.precision - pr) < 1e-12 and abs(r.recall - rc) < 1e-12 and abs(r.f1 - f1) < 1e-12
        f1s.append(f1)
        sup.append(sum(1 for a in t if a == c))
    assert rep["accuracy"].precision == 5 / 8 and rep["accuracy"].support == 8
    assert abs(rep["macro avg"].f1 - np.mean(f1s)) < 1e-12
    assert abs(rep["weighted avg"].f1 - np.average(f1s, weights=sup)) < 1e-12


def test_training_is_seeded_and_beats_chance(spark, tmp_path):
    rng = np.random.default_rng(0)
    rows = []
    for k in range(240):
        c = k % 3
        v = rng.normal(0, 0.3, 8)
        v[c] += 2.0
        rows.append((k, c, v.astype(float).tolist()))
    df = spark.createDataFrame(rows, "vec_id bigint, class_index int, embedding array<double>")
    data = M.features(df, "embedding")
    split = I.stratified_split(df.withColumnRenamed("class_index", "label"), 0.2, 42).select("vec_id", "split")
    data = data.join(split, "vec_id")
    tr, va = data.filter("split = 'train'"), data.filter("split = 'validation'")
    res = M.train_classifier(tr, va, max_epochs=4, path=str(tmp_path / "model"))
    pred = M.predict_top_k(res.model, va).join(va.select("vec_id", "class_index"), "vec_id")
    acc = pred.agg(F.avg((F.col("predicted_class") == F.col("class_index")).cast("double"))).first()[0]
    assert acc > 0.8
    again = M.train_classifier(tr, va, max_epochs=4)
    assert abs(again.validation_loss - res.validation_loss) < 1e-9
    top = pred.first()
    assert top.top5_classes[0] == top.predicted_class and abs(sum(top.top5_probs) - 1.0) < 1e-6


def test_training_passes_do_not_start_a_task_per_partition(spark):
    data = M.features(_imgs(spark, {0: 40, 1: 40}).where("label is not null").withColumnRenamed("label", "class_index"), "embedding").repartition(64)
    context = spark.sparkContext
    context.setJobGroup("many-partitions", "training")
    M.train_classifier(data, data, max_epochs=3)
    context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = {s for job in tracker.getJobIdsForGroup("many-partitions") for s in tracker.getJobInfo(job).stageIds}
    sizes = [i.numTasks for i in map(tracker.getStageInfo, stages) if i and i.numCompletedTasks]
    assert len(sizes) > 10 and sum(n >= 64 for n in sizes) <= 4  # to fill the cache and to count the rows


def test_preprocess_and_augment_shapes(spark):
    df = spark.createDataFrame([(1, 0, [float(i) / 64 for i in range(64)], 8, 8)], "vec_id bigint, label int, pixels array<float>, height int, width int")
    p = I.preprocess_images(df, size=28).first()
    assert len(p.pixels) == 784 and p.height == 28
    m = I.preprocess_images(df, size=8, mirror=True).first()
    assert abs(m.pixels[0] - 7 / 64) < 1e-6
    a = I.augment_images(df, copies=2, seed=3).orderBy("copy").collect()
    b = I.augment_images(df, copies=2, seed=3).orderBy("copy").collect()
    assert [r.copy for r in a] == [0, 1, 2] and a[0].pixels == df.first().pixels
    assert a[1].pixels == b[1].pixels and len(a[2].pixels) == 64


def test_noise_and_gaps_do_not_change_the_region():
    """A made-up mask: a large square, then the same with pinholes, a cut and specks, beside a smaller one."""
    mask = np.zeros((80, 90), dtype=bool)
    mask[10:50, 12:60] = True
    mask[60:75, 5:20] = True
    area, box = I._largest_region(I._clean_mask(mask))
    assert box == (8, 10, 51, 61) and abs(area - 44 * 52) <= 40
    noisy = mask.copy()
    noisy[20:22, 30:32] = False
    noisy[10:50, 40] = False
    noisy[[2, 70, 55], [80, 70, 40]] = True
    assert I._largest_region(I._clean_mask(noisy))[1] == box


def test_regions_match_a_flood_fill():
    rng = np.random.default_rng(2)
    for _ in range(40):
        mask = rng.random((17, 23)) < rng.choice([0.05, 0.3, 0.45])
        left, areas = {tuple(p) for p in np.argwhere(mask)}, [0]
        while left:
            todo, area = [left.pop()], 0
            while todo:
                y, x = todo.pop()
                area += 1
                near = {(y + a, x + b) for a in (-1, 0, 1) for b in (-1, 0, 1)} & left
                left -= near
                todo += near
            areas.append(area)
        assert I._largest_region(mask)[0] == max(areas)
    assert I._largest_region(np.zeros((3, 3), dtype=bool)) == (0, None)


def test_missing_values_keep_their_row_and_add_no_class(spark):
    rows = [(k, k % 2, [float(k % 2), 1.0]) for k in range(20)] + [(20, 1, None), (21, 0, [None, 1.0]), (22, 0, []), (23, 1, [1.0])]
    data = M.features(spark.createDataFrame(rows, "vec_id bigint, class_index int, embedding array<double>"), "embedding", 2)
    model = M.train_classifier(data, data, max_epochs=2).model
    found = M.predict_top_k(model, data, k=2).join(data.select("vec_id", "class_index"), "vec_id")
    got = {r.vec_id: (r.predicted_class, r.letter) for r in found.collect()}
    assert len(got) == 24 and all(got[k] == (None, None) for k in range(20, 24)) and got[3] == (1, "B")
    report = {r.row_name: r for r in M.classification_report(found, "class_index", "predicted_class").collect()}
    assert report.keys() == {"0", "1", "accuracy", "macro avg", "weighted avg"} and report["0"].recall == 10 / 12


def test_arriving_images_are_read_with_the_saved_model(spark, tmp_path, monkeypatch):
    from pyspark.ml.classification import LogisticRegression

    from quarry.plans.vision import arrivals as A
    from quarry.streaming.runner import CAMERA_SCHEMA, read_files_stream

    labels, rows = (0, 8, 10, 24), []
    for k in range(60):
        pixels = [10] * 784
        pixels[(k % 4) * 100 : (k % 4) * 100 + 90] = [200 + k % 7] * 90
        rows.append((k, 1, k, None, None, None, None, labels[k % 4] if k % 9 else None, pixels))
    rows += [(60, 1, 60, None, None, None, None, 0, None), (61, 1, 61, None, None, None, None, 0, [0] * 783), (62, 1, 62, None, None, None, None, 0, [256] * 784)]
    frames = spark.createDataFrame(rows, CAMERA_SCHEMA).repartition(4)
    frames.write.parquet(str(tmp_path / "in"))
    A.letter_model(frames, str(tmp_path / "models"))
    monkeypatch.setattr(LogisticRegression, "fit", lambda *a: 1 / 0)  # nothing is fitted again
    model = A.letter_model(frames, str(tmp_path / "models"))
    assert A.held_out_accuracy(model, frames).first().accuracy == 1
    for _ in range(2):  # the second run finds nothing new
        A.read_images(read_files_stream(spark, str(tmp_path / "in"), CAMERA_SCHEMA, max_files=2), model, str(tmp_path / "out"), str(tmp_path / "ck"))
    got = A.stored_letters(spark, str(tmp_path / "out")).collect()
    assert len(got) == 62
    assert {r.frame_id: (r.predicted_label, r.letter) for r in got} == {k: (labels[k % 4], "AIKY"[k % 4]) for k in range(60)} | {61: (None, None), 62: (None, None)}
