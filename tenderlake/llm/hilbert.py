"""Hilbert curve indexing using the transpose method (Skilling, AIP Conf. Proc. 707, 2004)."""

import numpy as np


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each row of integer coordinates in ``[0, 2 ** bits)``.

    Points with consecutive keys are spatially adjacent. A row's coordinates may use at most 63 bits in total.
    """
    if points.shape[1] * bits > 63:
        raise ValueError("A Hilbert key holds at most 63 bits.")
    axes = np.array(points.T, np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            should_invert = (axis >> level) & 1 == 1
            swap_mask = np.where(should_invert, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(should_invert, low_mask, swap_mask)
            axis ^= swap_mask

    keys = np.zeros(len(points), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            keys = (keys << 1) | ((axis >> level) & 1)
    # The interleaved bits are the Gray code of the Hilbert index, so decode them to binary.
    for shift in (1, 2, 4, 8, 16, 32):
        keys ^= keys >> shift
    return keys
