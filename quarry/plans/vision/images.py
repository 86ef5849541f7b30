"""Image tables: one row per image with a label and a pixel array.

Pixel work that needs NumPy (resizing, augmenting, region finding) runs in ``mapInPandas`` over
Arrow batches; everything else is column expressions and aggregates.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Letters of the static hand-sign alphabet: A to Y without J (J and Z need motion).
SIGN_LETTERS = "ABCDEFGHIKLMNOPQRSTUVWXY"


def assemble_pixels(df: DataFrame, pixel_cols: Sequence[str], height: int, width: int, key: str = "vec_id", label: str = "label") -> DataFrame:
    """Wide pixel columns (0..255) to one float array scaled to 0..1, in column order."""
    arr = F.array(*[(F.col(c).cast("float") / F.lit(255.0)).cast("float") for c in pixel_cols])
    return df.select(key, F.col(label).cast("int").alias("label"), arr.alias("pixels"), F.lit(height).alias("height"), F.lit(width).alias("width"))


def label_distribution(df: DataFrame, label: str = "label") -> DataFrame:
    """Images per label and each label's share of labelled images."""
    c = df.filter(F.col(label).isNotNull()).groupBy(F.col(label).cast("int").alias("label")).agg(F.count(F.lit(1)).alias("image_count"))
    total = c.agg(F.sum("image_count").alias("_n"))
    return c.crossJoin(F.broadcast(total)).select("label", "image_count", (F.col("image_count") / F.col("_n")).alias("share"))


def letter(index) -> F.Column:
    """Letter for class 0..23 (A to Y without J), else 'Error'."""
    letters = F.array(*[F.lit(ch) for ch in SIGN_LETTERS])
    return F.when(index.between(0, len(SIGN_LETTERS) - 1), F.get(letters, index.cast("int"))).otherwise(F.lit("Error"))


def label_index(df: DataFrame, label: str = "label") -> DataFrame:
    """Sorted distinct labels with dense class indices 0, 1, 2, ... (a table of one row per class)."""
    d = df.select(F.col(label).cast("int").alias("label")).filter(F.col("label").isNotNull()).distinct()
    return d.withColumn("class_index", (F.row_number().over(Window.orderBy("label")) - 1).cast("int"))


def encode_labels(df: DataFrame, key: str = "vec_id", label: str = "label") -> DataFrame:
    """Class index, one-hot vector and letter per labelled image (the class table is broadcast)."""
    idx = label_index(df, label)
    k = idx.agg(F.count(F.lit(1)).alias("_k"))
    j = df.select(key, F.col(label).cast("int").alias("label")).join(F.broadcast(idx), "label").crossJoin(F.broadcast(k))
    one_hot = F.transform(F.sequence(F.lit(0), F.col("_k") - 1), lambda i: F.when(i == F.col("class_index"), 1).otherwise(0))
    return j.select(key, "label", "class_index", one_hot.cast("array<int>").alias("one_hot"), letter(F.col("class_index")).alias("letter"))


def stratified_split(df: DataFrame, frac: float = 0.2, seed: int = 42, key: str = "vec_id", label: str = "label", buckets: int = 4096) -> DataFrame:
    """Per label, exactly round(frac·n) (half up) images go to 'validation', chosen by a seeded hash.

    The validation rows of a label are its round(frac·n) smallest seeded hashes (ties by key), so
    the split does not depend on partitioning. Exact and skew-safe: rows are counted per (label,
    hash range) — the top bits of the hash, ``buckets`` a power of two — the range where each
    label's cut falls is found from those small counts, and only rows of that range are ranked.
    """
    bits = max(1, int(buckets).bit_length() - 1)
    h = F.xxhash64(F.lit(seed), F.col(key))
    d = df.filter(F.col(label).isNotNull()).select(key, F.col(label).cast("int").alias("label"), h.alias("_h"))
    d = d.withColumn("_b", F.shiftright(F.col("_h"), 64 - bits))
    counts = d.groupBy("label", "_b").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("label").orderBy("_b")
    counts = counts.withColumns(
        {
            "_cum": F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, 0)),
            "_tot": F.sum("_n").over(Window.partitionBy("label")),
        }
    )
    counts = counts.withColumn("_k", F.floor(F.col("_tot") * F.lit(frac) + F.lit(0.5)))
    cut = counts.filter((F.col("_cum") >= F.col("_k")) & (F.col("_cum") - F.col("_n") < F.col("_k"))).select(
        "label", F.col("_b").alias("_cut"), (F.col("_k") - (F.col("_cum") - F.col("_n"))).alias("_need")
    )
    j = d.join(F.broadcast(cut), "label", "left")
    border = j.filter(F.col("_b") == F.col("_cut"))
    ranked = border.withColumn("_r", F.row_number().over(Window.partitionBy("label").orderBy("_h", key)))
    chosen = ranked.filter(F.col("_r") <= F.col("_need")).select(key, F.lit(True).alias("_in"))
    out = j.join(chosen, key, "left")
    val = (F.col("_b") < F.col("_cut")) | F.coalesce(F.col("_in"), F.lit(False))
    return out.select(key, "label", F.when(F.col("_cut").isNotNull() & val, "validation").otherwise("train").alias("split"))


def _bilinear(img: np.ndarray, out_h: int, out_w: int) -> np.ndarray:
    h, w = img.shape
    ys = np.clip((np.arange(out_h) + 0.5) * h / out_h - 0.5, 0, h - 1)
    xs = np.clip((np.arange(out_w) + 0.5) * w / out_w - 0.5, 0, w - 1)
    y0, x0 = np.floor(ys).astype(int), np.floor(xs).astype(int)
    y1, x1 = np.minimum(y0 + 1, h - 1), np.minimum(x0 + 1, w - 1)
    wy, wx = (ys - y0)[:, None], (xs - x0)[None, :]
    top = img[y0][:, x0] * (1 - wx) + img[y0][:, x1] * wx
    bot = img[y1][:, x0] * (1 - wx) + img[y1][:, x1] * wx
    return top * (1 - wy) + bot * wy


def _to_grey(arr: np.ndarray, h: int, w: int) -> np.ndarray:
    if arr.size == h * w * 3:
        rgb = arr.reshape(h, w, 3)
        return rgb @ np.array([0.299, 0.587, 0.114])
    return arr.reshape(h, w)


def preprocess_images(df: DataFrame, size: int = 28, mirror: bool = False, scale: float = 1.0) -> DataFrame:
    """Greyscale (RGB weights .299/.587/.114), bilinear resize to size x size, scale, optional mirror."""
    from ...session import ship_package

    ship_package(df.sparkSession)

    def fn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = []
            for px, h, w in zip(b["pixels"], b["height"], b["width"]):
                g = _bilinear(_to_grey(np.asarray(px, dtype=np.float64), int(h), int(w)), size, size) * scale
                if mirror:
                    g = g[:, ::-1]
                out.append(g.astype(np.float32).ravel())
            r = b.drop(columns=["pixels", "height", "width"])
            r["pixels"] = out
            r["height"] = size
            r["width"] = size
            yield r

    keep = [f.simpleString() for f in df.schema.fields if f.name not in ("pixels", "height", "width")]
    schema = ", ".join(s.replace(":", " ", 1) for s in keep) + ", pixels array<float>, height int, width int"
    return df.mapInPandas(fn, schema)


def _affine_sample(img: np.ndarray, rng: np.random.Generator, rot: float, zoom: float, shift: float, shear: float) -> np.ndarray:
    h, w = img.shape
    a = np.deg2rad(rng.uniform(-rot, rot))
    zx, zy = rng.uniform(1 - zoom, 1 + zoom, 2)
    tx, ty = rng.uniform(-shift, shift) * w, rng.uniform(-shift, shift) * h
    sh = rng.uniform(-shear, shear)
    m = np.array([[np.cos(a), -np.sin(a)], [np.sin(a), np.cos(a)]]) @ np.array([[1, sh], [0, 1]]) @ np.diag([zx, zy])
    inv = np.linalg.inv(m)
    yy, xx = np.mgrid[0:h, 0:w]
    cy, cx = (h - 1) / 2, (w - 1) / 2
    src = inv @ np.stack([xx.ravel() - cx - tx, yy.ravel() - cy - ty])
    sx = np.clip(np.rint(src[0] + cx).astype(int), 0, w - 1)
    sy = np.clip(np.rint(src[1] + cy).astype(int), 0, h - 1)
    return img[sy, sx].reshape(h, w)


def augment_images(df: DataFrame, copies: int = 1, seed: int = 42, key: str = "vec_id", rotation: float = 10.0, zoom: float = 0.1, shift: float = 0.1, shear: float = 0.1) -> DataFrame:
    """Seeded augmented copies: random rotation, zoom, shifts and shear, nearest-edge fill.

    Copy ``i`` of an image draws from a generator seeded by (seed, key, i), so results do not
    depend on partitioning. Output keeps the original row as copy 0.
    """
    from ...session import ship_package

    ship_package(df.sparkSession)
    rep = df.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies))))

    def fn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = []
            for k, c, px, h, w in zip(b[key], b["copy"], b["pixels"], b["height"], b["width"]):
                img = np.asarray(px, dtype=np.float32).reshape(int(h), int(w))
                if c:
                    rng = np.random.default_rng([seed, int(k), int(c)])
                    img = _affine_sample(img, rng, rotation, zoom, shift, shear)
                out.append(img.astype(np.float32).ravel())
            r = b.copy()
            r["pixels"] = out
            yield r

    return rep.mapInPandas(fn, rep.schema)


def _hsv(rgb: np.ndarray) -> np.ndarray:
    """RGB 0..255 to HSV on the 0..180 / 0..255 / 0..255 scale."""
    r, g, b = (rgb[..., i] / 255.0 for i in range(3))
    mx, mn = np.maximum(np.maximum(r, g), b), np.minimum(np.minimum(r, g), b)
    d = mx - mn
    hue = np.zeros_like(mx)
    m = d > 0
    rm, gm = m & (mx == r), m & (mx == g) & (mx != r)
    bm = m & ~rm & ~gm
    hue[rm] = ((g - b)[rm] / d[rm]) % 6
    hue[gm] = ((b - r)[gm] / d[gm]) + 2
    hue[bm] = ((r - g)[bm] / d[bm]) + 4
    s = np.where(mx > 0, d / np.where(mx > 0, mx, 1), 0)
    return np.stack([hue * 30, s * 255, mx * 255], axis=-1)


#: A disc of five pixels across.
DISC = np.array([[0, 0, 1, 0, 0], [1, 1, 1, 1, 1], [1, 1, 1, 1, 1], [1, 1, 1, 1, 1], [0, 0, 1, 0, 0]], dtype=bool)
BLUR = np.array([1, 4, 6, 4, 1]) / 16


def _grown(mask: np.ndarray, shape: np.ndarray = DISC) -> np.ndarray:
    """The mask with ``shape`` laid over each of its pixels."""
    r = len(shape) // 2
    wide = np.pad(mask, r)
    out = np.zeros_like(mask)
    for dy, dx in np.argwhere(shape):
        out |= wide[dy : dy + mask.shape[0], dx : dx + mask.shape[1]]
    return out


def _shrunk(mask: np.ndarray) -> np.ndarray:
    return ~_grown(~mask)


def _clean_mask(mask: np.ndarray) -> np.ndarray:
    """Close gaps, remove specks, then smooth the outline."""
    mask = _shrunk(_grown(mask))
    mask = _grown(_shrunk(mask))
    soft = np.pad(mask * 255.0, 2)
    soft = sum(w * soft[i : i + mask.shape[0]] for i, w in enumerate(BLUR))
    soft = sum(w * soft[:, i : i + mask.shape[1]] for i, w in enumerate(BLUR))
    return soft >= 0.5


def _largest_region(mask: np.ndarray) -> tuple[int, tuple[int, int, int, int] | None]:
    """Pixel area and bounding box (y0, x0, y1, x1) of the largest connected region.

    Regions are joined from the runs of set pixels in each row: two runs of neighbouring rows belong
    together where they touch, diagonally too.
    """
    edges = np.diff(np.pad(mask, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    rows, starts = np.nonzero(edges == 1)
    ends = np.nonzero(edges == -1)[1]
    if not len(rows):
        return 0, None
    # in one line of all rows, a run touches those of the next row from the first that ends at or after its start
    width = mask.shape[1] + 2
    first = np.searchsorted(rows * width + ends, (rows + 1) * width + starts)
    last = np.searchsorted(rows * width + starts, (rows + 1) * width + ends, side="right")
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    for i in np.flatnonzero(last > first):
        for j in range(first[i], last[i]):
            a, b = root(i), root(j)
            parent[max(a, b)] = min(a, b)
    regions = np.array([root(i) for i in range(len(rows))])
    areas = np.bincount(regions, ends - starts)
    hit = regions == areas.argmax()
    return int(areas.max()), (int(rows[hit].min()), int(starts[hit].min()), int(rows[hit].max()), int(ends[hit].max()) - 1)


def detect_regions(frames: DataFrame, lower=(0, 20, 70), upper=(20, 255, 255), min_area: int = 3000, pad: int = 40) -> DataFrame:
    """Largest skin-coloured region per RGB frame: cleaned HSV mask, area, padded and clipped box, and crop.

    ``frames`` has (frame_id, pixels as RGB 0..255 row-major, height, width). Frames without a
    region of ``min_area`` pixels keep a NULL box and crop; the area is NULL too where pixels are missing.
    """
    from ...session import ship_package

    ship_package(frames.sparkSession)

    def fn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = []
            for fid, px, h, w in zip(b["frame_id"], b["pixels"], b["height"], b["width"]):
                if px is None or pd.isna(h) or pd.isna(w) or len(px) != h * w * 3 or np.isnan(np.asarray(px, dtype=np.float64)).any():
                    rows.append((fid, *[None] * 6))
                    continue
                h, w = int(h), int(w)
                rgb = np.asarray(px, dtype=np.float64).reshape(h, w, 3)
                hsv = _hsv(rgb)
                mask = np.all((hsv >= np.array(lower)) & (hsv <= np.array(upper)), axis=-1)
                area, box = _largest_region(_clean_mask(mask))
                if box is None or area < min_area:
                    rows.append((fid, int(area), None, None, None, None, None))
                    continue
                y0, x0 = max(0, box[0] - pad), max(0, box[1] - pad)
                y1, x1 = min(h - 1, box[2] + pad), min(w - 1, box[3] + pad)
                crop = rgb[y0 : y1 + 1, x0 : x1 + 1].astype(np.float32).ravel()
                rows.append((fid, int(area), y0, x0, y1, x1, crop))
            yield pd.DataFrame(rows, columns=["frame_id", "region_area", "y0", "x0", "y1", "x1", "crop"], dtype=object)

    return frames.select("frame_id", "pixels", "height", "width").mapInPandas(
        fn, "frame_id bigint, region_area int, y0 int, x0 int, y1 int, x1 int, crop array<float>"
    )
