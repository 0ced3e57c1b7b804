"""Sort keys along randomly rotated and shifted Hilbert curves."""

from dataclasses import dataclass

import numpy as np

NUM_AXES = 16
BITS_PER_AXIS = 12


@dataclass(frozen=True)
class Curve:
    """A shifted Hilbert curve over a low-dimensional random projection of the unit ball."""

    directions: np.ndarray
    shift: np.ndarray

    @classmethod
    def random(cls, width: int, rng: np.random.Generator) -> "Curve":
        """Create a random curve for `width`-dimensional points."""
        directions, _ = np.linalg.qr(rng.standard_normal((width, min(NUM_AXES, width))))
        return cls(directions, rng.uniform(0, 2, directions.shape[1]))

    def keys(self, points: np.ndarray) -> np.ndarray:
        """Return one row of key bytes per point; keys sort lexicographically in curve order."""
        # Avoid BLAS so that a point's key does not depend on which batch it is in.
        projected = np.einsum("pw,wa->pa", points, self.directions)
        coords = np.clip(
            (projected + 1 + self.shift) / 4 * 2**BITS_PER_AXIS, 0, 2**BITS_PER_AXIS - 1
        )
        return hilbert_keys(coords.astype(np.uint16), BITS_PER_AXIS)


def hilbert_keys(coords: np.ndarray, bits: int) -> np.ndarray:
    """Return the big-endian Hilbert index of each row of `bits`-bit grid coordinates.

    Uses the transform from Skilling, "Programming the Hilbert curve" (2004).
    """
    axes = coords.T.copy()
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            invert_mask = (axis >> level & 1) * low_mask
            swap_mask = (axes[0] ^ axis) & (low_mask ^ invert_mask)
            axes[0] ^= invert_mask | swap_mask
            axis ^= swap_mask
    levels = np.arange(bits - 1, -1, -1, dtype=coords.dtype)
    gray = (
        (axes >> levels[:, None, None] & 1)
        .astype(np.uint8)
        .reshape(bits * len(axes), -1)
    )
    return np.ascontiguousarray(
        np.packbits(np.bitwise_xor.accumulate(gray, axis=0), axis=0).T
    )
