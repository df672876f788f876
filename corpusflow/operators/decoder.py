"""A trained decoder network as a model for :mod:`corpusflow.operators.models`, in NumPy."""

from __future__ import annotations

import hashlib
import math
import uuid
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from corpusflow.operators.models import layer_norm
from corpusflow.sources.shared_files import map_array, write_file
from corpusflow.workspace import checkpoint_root, ensure_importable

ERF_STEPS = 512  # grid points per unit; erf is 1 to double precision beyond 6
_GRID = np.arange(-6 * ERF_STEPS, 6 * ERF_STEPS + 1) / ERF_STEPS
_GRID_ERF = np.array([math.erf(x) for x in _GRID])
_GRID_SLOPE = 2 / math.sqrt(math.pi) * np.exp(-(_GRID**2))

QUERY_BLOCK = 64  # positions whose attention is worked out together


def erf(x: np.ndarray) -> np.ndarray:
    """The error function to 12 places: a cubic Taylor step from the nearest grid point."""
    x = np.clip(x, -6, 6)
    i = np.rint(x * ERF_STEPS)
    at = i / ERF_STEPS
    x -= at
    i = i.astype(np.int32) + 6 * ERF_STEPS
    # 1 - at * d + (2 * at^2 - 1) / 3 * d^2 for a step d, times the slope
    step = at * at
    step *= 2
    step -= 1
    step *= x
    step /= 3
    step -= at
    step *= x
    step += 1
    step *= x
    step *= _GRID_SLOPE.take(i)
    step += _GRID_ERF.take(i)
    return step


class Decoder:
    """Pre-norm causal transformer with learned positions and an output layer tied to the token
    embedding. ``weights`` maps parameter names to arrays, as a saved checkpoint does."""

    def __init__(self, weights: Mapping[str, np.ndarray], heads: int = 4):
        self.w, self.heads = weights, heads
        self.vocab_size, self.width = weights["tok_emb.weight"].shape
        self.positions = weights["pos_emb"].reshape(-1, self.width)
        self.max_context = len(self.positions)
        self.blocks = len({name.split(".")[1] for name in weights if name.startswith("blocks.")})
        self._later = np.triu(np.full((QUERY_BLOCK, QUERY_BLOCK), -np.inf), 1)
        # Attention holds one score per head and position, often more than there are logits. About
        # four such arrays are in use at a time, and small ones stay in the processor's cache.
        self.floats_per_token = 4 * max(self.vocab_size, heads * self.max_context)

    def _linear(self, x: np.ndarray, name: str, sep: str = ".") -> np.ndarray:
        return x @ self.w[f"{name}{sep}weight"].T + self.w[f"{name}{sep}bias"]

    def _norm(self, x: np.ndarray, name: str) -> np.ndarray:
        return layer_norm(x) * self.w[f"{name}.weight"] + self.w[f"{name}.bias"]

    def _attention(self, x: np.ndarray, name: str) -> np.ndarray:
        rows, length, width = x.shape
        qkv = self._linear(x, f"{name}.in_proj", "_").reshape(rows, length, 3, self.heads, -1)
        q, k, v = qkv.transpose(2, 0, 3, 1, 4)
        q, k = q / math.sqrt(width // self.heads), k.transpose(0, 1, 3, 2)
        mixed = np.empty(v.shape)
        for a in range(0, length, QUERY_BLOCK):
            b = min(a + QUERY_BLOCK, length)
            # These queries see nothing after ``b``, and of their own block only what is not ``later``.
            share = q[:, :, a:b] @ k[..., :b]
            share[..., a:] += self._later[: b - a, : b - a]
            share -= share.max(axis=-1, keepdims=True)
            np.exp(share, out=share)
            mixed[:, :, a:b] = share @ v[:, :, :b] / share.sum(axis=-1, keepdims=True)
        return self._linear(mixed.transpose(0, 2, 1, 3).reshape(x.shape), f"{name}.out_proj")

    def logits(self, ids: np.ndarray, pad_mask: np.ndarray | None = None) -> np.ndarray:
        """Logits [B, T, V]. Padding is on the right, where the causal mask hides it from real tokens."""
        x = self.w["tok_emb.weight"][ids] + self.positions[: ids.shape[1]]
        for i in range(self.blocks):
            x = x + self._attention(self._norm(x, f"blocks.{i}.ln1"), f"blocks.{i}.attn")
            h = self._linear(self._norm(x, f"blocks.{i}.ln2"), f"blocks.{i}.mlp.0")
            x = x + self._linear(h * (1 + erf(h / math.sqrt(2))) / 2, f"blocks.{i}.mlp.2")
        return self._norm(x, "ln_f") @ self.w["tok_emb.weight"].T


class SavedWeights(Mapping):
    """A checkpoint's parameters by name, mapped from the files they were saved in.

    Only names and shapes travel with it, so models of any size reach the tasks that apply them."""

    def __init__(self, files: dict[str, tuple[str, tuple[int, ...]]]):
        self.files, self._mapped = files, {}

    def __getitem__(self, name: str) -> np.ndarray:
        if name not in self._mapped:
            path, shape = self.files[name]
            self._mapped[name] = map_array(path, "f8", shape)
        return self._mapped[name]

    def __iter__(self):
        return iter(self.files)

    def __len__(self) -> int:
        return len(self.files)

    def __reduce__(self):
        return SavedWeights, (self.files,)

    def outline(self) -> dict[str, np.ndarray]:
        """Arrays of the right shapes that hold nothing, to read a model's sizes from."""
        return {name: np.broadcast_to(0.0, shape) for name, (_, shape) in self.files.items()}


def save_weights(parameters: DataFrame) -> dict[str, SavedWeights]:
    """Save the tensors of all checkpoints (checkpoint, name, shape, weights) from the tasks that read
    them, one file each in the shared folder, as doubles. Returns each checkpoint's parameters."""
    spark = parameters.sparkSession
    ensure_importable(spark)
    folder = f"{checkpoint_root(spark)}/corpusflow/weights/{uuid.uuid4().hex}"

    def save(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            paths = []
            for row in batch.itertuples():
                name = hashlib.sha1(f"{row.checkpoint}\x00{row.name}".encode()).hexdigest()
                write_file(f"{folder}/{name}", np.asarray(row.weights, "f8").data)
                paths.append(f"{folder}/{name}")
            yield batch[["checkpoint", "name", "shape"]].assign(path=paths)

    saved = parameters.select("checkpoint", "name", "shape", "weights").mapInPandas(
        save, "checkpoint string, name string, shape array<int>, path string"
    )
    found: dict[str, dict] = {}
    for r in saved.collect():  # a few hundred names a checkpoint
        found.setdefault(r["checkpoint"], {})[r["name"]] = (r["path"], tuple(r["shape"]))
    return {checkpoint: SavedWeights(files) for checkpoint, files in sorted(found.items())}
