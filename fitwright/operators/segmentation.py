"""U-Net training and segmentation for scenes of any size.

A single shuffle splits the scenes into patches of bounded size. Each has a halo covering the network's receptive field,
so the result does not depend on patch boundaries. Training uses federated averaging (McMahan et al., 2017): in each
epoch, every block of patches updates the global weights independently, and only weights are sent back.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, size, struct

from fitwright.errors import NotEnoughData
from fitwright.operators.blocks import Blocks, coalesce_batches
from fitwright.operators.unet import RECEPTIVE_RADIUS, STRIDE, forward, initial_weights
from fitwright.parallelism import shuffle_partition_count
from fitwright.workspace import checkpoint, checkpoint_and_measure

PATCH_KEY = ("scene_id", "patch_y", "patch_x")

# Patch partitioning is independent of the executor count, so the trained weights are too.
_MIN_TASKS = 8
_PIXELS_PER_TASK = 1_000_000
_STEPS_PER_PASS = 8
_PEAK_LEARNING_RATE = 0.02
_WEIGHT_DECAY = 0.05
# Clip gradients to this norm so that a single outlier scene cannot destabilize training.
_MAX_GRADIENT = 0.2
# Adam decay rates for the first and second moment estimates (Kingma and Ba, 2015).
_MEAN_MEMORY, _SQUARE_MEMORY = 0.9, 0.99
_PIXELS_PER_BATCH = 2**16


def extract_patches(pixels: DataFrame, patch_size: int = 128) -> DataFrame:
    """Group distinct ``(scene_id, y, x, ...)`` rows into square patches and checkpoint one row per non-empty patch.

    Patches are ``patch_size`` pixels wide. The ``pixels`` column also includes halo pixels, where ``is_own`` is false.
    """
    if patch_size < 1:
        raise ValueError("A patch must be at least one pixel wide.")
    assigned = pixels.select("scene_id", struct("*").alias("pixel"))
    for axis in "yx":
        first, last = (
            f"int(floor((bigint(pixel.{axis}) + {offset}) / {patch_size}))"
            for offset in (-RECEPTIVE_RADIUS, RECEPTIVE_RADIUS)
        )
        assigned = assigned.withColumn(
            f"patch_{axis}", expr(f"explode(sequence({first}, {last}))")
        )
    is_own = expr(
        f"patch_y = floor(pixel.y / {patch_size}) AND patch_x = floor(pixel.x / {patch_size})"
    )
    grouped = assigned.repartition(
        shuffle_partition_count(pixels.sparkSession), *PATCH_KEY
    ).groupBy(*PATCH_KEY)
    patches = grouped.agg(
        collect_list(col("pixel").withField("is_own", is_own)).alias("pixels")
    )
    return checkpoint(patches.filter("array_contains(pixels.is_own, true)"))


def _rasterize(
    pixels: pa.StructArray, features: Sequence[str]
) -> tuple[np.ndarray, tuple]:
    """Return the smallest image aligned to the scene's pooling grid that contains the pixels, and their indices."""
    indices = tuple(
        coords - coords.min() // STRIDE * STRIDE
        for coords in (pixels.field(axis).to_numpy() for axis in "yx")
    )
    image = np.zeros(
        (
            *((coords.max() // STRIDE + 1) * STRIDE for coords in indices),
            len(features) + 1,
        ),
        np.float32,
    )
    centred = (4 * pixels.field(name).to_numpy() - 2 for name in features)
    image[indices] = np.column_stack([*centred, np.ones(len(pixels))])
    return image, indices


@dataclass(frozen=True)
class UNet:
    """A trained U-Net and its feature columns, which must be finite and scaled to approximately [0, 1]."""

    features: list[str]
    weights: list[float]

    def segment(self, patches: DataFrame) -> DataFrame:
        """Return each input row of ``extract_patches`` once, with its class 1 ``probability``. Does not shuffle."""
        schema = f"{patches.schema['pixels'].dataType.elementType.toNullable().toDDL()}, probability double"
        return (
            patches.select("pixels")
            .mapInArrow(self._segment_batches, schema)
            .drop("is_own")
        )

    def _segment_batches(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        weights = np.float32(self.weights)

        def segment_patch(pixels):
            image, indices = _rasterize(pixels, self.features)
            probabilities = pa.array(forward(weights, image)[0][indices], pa.float64())
            rows = pa.RecordBatch.from_struct_array(pixels).append_column(
                "probability", probabilities
            )
            return rows.filter(rows["is_own"])

        predictions = (
            segment_patch(patch.values)
            for batch in batches
            for patch in batch["pixels"]
        )
        for table in coalesce_batches(predictions, _PIXELS_PER_BATCH):
            yield from table.combine_chunks().to_batches()


def _build_training_images(
    patches: pa.RecordBatch, features: Sequence[str], label: str
) -> list[np.ndarray]:
    """Convert patches to images with an extra label channel. Halo labels belong to other patches and are masked."""
    examples = []
    for pixels in (patch.values for patch in patches["pixels"]):
        image, indices = _rasterize(pixels, features)
        is_own, pixel_labels = (
            pixels.field(name).to_numpy(zero_copy_only=False)
            for name in ("is_own", label)
        )
        labels = np.full(image.shape[:2], np.nan, np.float32)
        labels[indices] = np.where(is_own, pixel_labels, np.nan)
        examples.append(np.dstack([image, labels]))
    return examples


def _train_block(examples: list[np.ndarray], start: tuple) -> tuple[np.ndarray, int]:
    """Train for one epoch with random rotations and flips, and weight the result by the labelled pixel count."""
    (weights, first_moment, second_moment), steps, total_steps, seed = start
    label_counts = np.array(
        [np.isfinite(example[..., -1]).sum() for example in examples]
    )
    rng = np.random.default_rng([seed, steps[0], label_counts.sum()])
    order = np.resize(rng.permutation(len(examples)), max(len(examples), len(steps)))
    for step, batch_indices in zip(steps, np.array_split(order, len(steps))):
        augmented = (
            np.rot90(examples[index], rng.integers(4))[:: rng.choice([1, -1])]
            for index in batch_indices
        )
        gradient_sum = sum(
            forward(weights, example[..., :-1])[1](example[..., -1])
            for example in augmented
        )
        gradient = gradient_sum / float(len(batch_indices) * label_counts.mean())
        gradient *= _MAX_GRADIENT / max(np.linalg.norm(gradient), _MAX_GRADIENT)
        first_moment = _MEAN_MEMORY * first_moment + (1 - _MEAN_MEMORY) * gradient
        second_moment = (
            _SQUARE_MEMORY * second_moment + (1 - _SQUARE_MEMORY) * gradient**2
        )
        update = (
            first_moment
            / (1 - _MEAN_MEMORY**step)
            / (np.sqrt(second_moment / (1 - _SQUARE_MEMORY**step)) + 1e-8)
        )
        weights = weights - _PEAK_LEARNING_RATE * (1 - (step - 1) / total_steps) * (
            update + _WEIGHT_DECAY * weights
        )
    return (
        np.array([weights, first_moment, second_moment], np.float64)
        * label_counts.sum(),
        label_counts.sum(),
    )


def fit_unet(
    patches: DataFrame,
    features: Sequence[str],
    label: str,
    epochs: int = 20,
    seed: int = 42,
) -> UNet:
    """Train a U-Net on all pixels labelled 0 or 1 in every epoch. Pixels with a null ``label`` only provide context."""
    if epochs < 1:
        raise ValueError("Training takes at least one pass.")
    features = list(features)
    fields = ", ".join(
        f"pixel.`{name}`" for name in ("y", "x", "is_own", label, *features)
    )
    labelled_patches = patches.filter(
        f"exists(pixels, pixel -> pixel.is_own AND pixel.`{label}` IS NOT NULL)"
    )
    projected = labelled_patches.selectExpr(
        *PATCH_KEY, f"transform(pixels, pixel -> struct({fields})) AS pixels"
    )
    training, stats = checkpoint_and_measure(projected, pixels=F.sum(size("pixels")))
    if not stats["rows"]:
        raise NotEnoughData(
            "There is no labelled training pixel for the U-Net to learn from."
        )
    num_partitions = max(_MIN_TASKS, -(-stats["pixels"] // _PIXELS_PER_TASK))
    partitioned = (
        training.repartition(num_partitions, *PATCH_KEY)
        .sortWithinPartitions(*PATCH_KEY)
        .select("pixels")
    )
    weights = initial_weights(len(features) + 1, seed)
    state = np.array([weights, np.zeros_like(weights), np.zeros_like(weights)])
    schedule = np.arange(1, epochs * _STEPS_PER_PASS + 1).reshape(
        epochs, _STEPS_PER_PASS
    )
    with Blocks(
        partitioned, partial(_build_training_images, features=features, label=label)
    ) as blocks:
        for steps in schedule.tolist():
            weighted_state, label_count = blocks.fold(
                _train_block, (state, steps, schedule.size, seed)
            )
            state = np.float32(weighted_state / label_count)
    return UNet(features, state[0].tolist())
