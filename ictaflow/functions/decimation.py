"""Zero-phase Chebyshev type I low-pass used before decimation, in NumPy.

Design (the public SciPy defaults for IIR decimation): order 8, 0.05 dB
passband ripple, cutoff 0.8/q of Nyquist, bilinear transform; run forwards
then backwards, with 27 samples of odd reflection at each true end of the
file and each pass started in its steady state for its first input value.

Each pass runs the recursion in matrix steps of 128 frames, all channels at
once. The same code serves a whole file and a block cut from the middle of one:
a block carries ``overlap_frames(q)`` extra input frames on each side, the
length after which the filter has forgotten its start to 1e-17, and its
interior output then equals the whole-file result to round-off.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

ORDER = 8
RIPPLE_DB = 0.05
PAD = 27              # 3 * (2 * sections + 1): odd reflection at each file end
_TAIL = 1e-17
STEP = 128            # inputs that one matrix step of the recursion takes


@lru_cache(maxsize=64)
def cheby1_sections(q: int, order: int = ORDER, ripple_db: float = RIPPLE_DB) -> np.ndarray:
    """Second-order sections [b0, b1, b2, 1, a1, a2] of the digital low-pass
    with cutoff 0.8/q of Nyquist."""
    wn = 0.8 / q
    eps = np.sqrt(10 ** (0.1 * ripple_db) - 1)
    mu = np.arcsinh(1 / eps) / order
    m = np.arange(-order + 1, order, 2)
    p = -np.sinh(mu + 1j * np.pi * m / (2 * order))
    k = np.prod(-p).real
    if order % 2 == 0:
        k = k / np.sqrt(1 + eps * eps)
    fs2 = 4.0                                  # 2 * fs with fs = 2 (Nyquist = 1)
    wo = fs2 * np.tan(np.pi * wn / 2)          # pre-warped cutoff
    p = p * wo
    k = k * wo ** order
    pz = (fs2 + p) / (fs2 - p)
    kz = k * np.real(1 / np.prod(fs2 - p))
    upper = sorted(pz[pz.imag > 1e-12], key=lambda z: abs(z))
    sections = [[1.0, 2.0, 1.0, 1.0, -2 * z.real, abs(z) ** 2] for z in upper]
    real = pz[np.abs(pz.imag) <= 1e-12]
    for z in real:
        sections.append([1.0, 1.0, 0.0, 1.0, -z.real, 0.0])
    sos = np.array(sections, dtype=np.float64)
    sos[0, :3] *= kz
    return sos


def sos_filter(sos: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Direct recursion of a cascade of sections from zero state (1-D)."""
    y = np.asarray(x, dtype=np.float64).copy()
    for b0, b1, b2, _, a1, a2 in sos:
        out = np.empty_like(y)
        x1 = x2 = y1 = y2 = 0.0
        for n in range(len(y)):
            v = b0 * y[n] + b1 * x1 + b2 * x2 - a1 * y1 - a2 * y2
            x2, x1 = x1, y[n]
            y2, y1 = y1, v
            out[n] = v
        y = out
    return y


@lru_cache(maxsize=64)
def impulse_response(q: int) -> np.ndarray:
    """Impulse response of the low-pass, truncated where the remaining tail
    is negligible."""
    sos = cheby1_sections(q)
    n = 4096 * max(1, q)
    while True:
        x = np.zeros(n)
        x[0] = 1.0
        h = sos_filter(sos, x)
        tail = np.cumsum(np.abs(h)[::-1])[::-1]
        keep = np.nonzero(tail > _TAIL * tail[0])[0]
        length = int(keep[-1]) + 1 if len(keep) else 1
        if length < n:
            return h[:length].copy()
        n *= 2


def overlap_frames(q: int) -> int:
    """Input frames a block must carry on each side of its output range."""
    return int(len(impulse_response(q)) + 2 * PAD + 8)


def _advance(sos: np.ndarray, state: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One step of the cascade for k signals at once: state (2 * sections, k)
    and input (k,) give the next state and the output."""
    after = np.empty_like(state)
    for i, (b0, b1, b2, _, a1, a2) in enumerate(sos):
        y = b0 * x + state[2 * i]
        after[2 * i] = b1 * x - a1 * y + state[2 * i + 1]
        after[2 * i + 1] = b2 * x - a2 * y
        x = y
    return after, x


@lru_cache(maxsize=64)
def _step_matrices(q: int) -> tuple[np.ndarray, ...]:
    """The recursion over STEP inputs as matrices: outputs from inputs and from
    the state, the next state from inputs and from the state, and the state
    that a constant input of 1 settles in."""
    sos = cheby1_sections(q)
    n = 2 * len(sos)
    # n unit states with no input, and one zero state with a unit impulse
    state, out, impulse_states = np.eye(n, n + 1), np.empty((STEP, n + 1)), np.empty((n, STEP))
    for k in range(STEP):
        x = np.zeros(n + 1)
        x[n] = k == 0
        state, out[k] = _advance(sos, state, x)
        impulse_states[:, k] = state[:, n]
        if k == 0:
            settled = np.linalg.solve(np.eye(n) - state[:, :n], state[:, n])
    lag = np.subtract.outer(np.arange(STEP), np.arange(STEP))
    forced = np.where(lag >= 0, out[np.maximum(lag, 0), n], 0.0)
    return forced, out[:, :n].copy(), impulse_states[:, ::-1].copy(), state[:, :n].copy(), settled


def _steady_pass(x: np.ndarray, q: int) -> np.ndarray:
    """Causal filtering of each column of x (n, C) started in steady state for
    x[0]. Each decaying tail keeps its relative accuracy, so frames of silence
    after a signal can still be normalised."""
    forced, free, gather, carry, settled = _step_matrices(q)
    n, c = x.shape
    steps = -(-n // STEP)
    blocks = np.zeros((steps, STEP, c))
    blocks.reshape(-1, c)[:n] = x
    states = np.empty((steps, len(settled), c))
    state = settled[:, None] * x[0]
    for k, added in enumerate(gather @ blocks):
        states[k] = state
        state = carry @ state + added
    return (forced @ blocks + free @ states).reshape(-1, c)[:n]


def zero_phase(x: np.ndarray, q: int, at_start: bool, at_end: bool) -> np.ndarray:
    """Forward-backward low-pass of each column of x (frames, channels).

    ``at_start``/``at_end`` say whether x begins/ends at a true end of the
    file, where odd reflection is added; elsewhere the block's overlap
    absorbs the start-up of each pass.
    """
    x = np.asarray(x, dtype=np.float64)
    parts, lo = [], 0
    if at_start:
        parts.append(2 * x[0] - x[PAD:0:-1])
        lo = PAD
    parts.append(x)
    if at_end:
        parts.append(2 * x[-1] - x[-2:-PAD - 2:-1])
    ext = np.concatenate(parts, axis=0) if len(parts) > 1 else x
    y = _steady_pass(ext, q)
    y = _steady_pass(y[::-1], q)[::-1]
    return y[lo:lo + x.shape[0]]


def zero_phase_direct(x: np.ndarray, q: int) -> np.ndarray:
    """Whole-file forward-backward filtering by direct recursion with
    steady-state initial conditions (slow; used to check the blocked form)."""
    sos = cheby1_sections(q)
    x = np.asarray(x, dtype=np.float64)
    ext = np.concatenate([2 * x[0] - x[PAD:0:-1], x, 2 * x[-1] - x[-2:-PAD - 2:-1]])

    def steady(v):
        # Steady state for a constant input equals starting from a long run
        # of that constant; run the recursion over it and discard it.
        run = np.full(len(impulse_response(q)) * 4, v[0])
        return sos_filter(sos, np.concatenate([run, v]))[len(run):]

    y = steady(ext)
    y = steady(y[::-1])[::-1]
    return y[PAD:PAD + len(x)]
