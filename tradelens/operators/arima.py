"""ARIMA(1,1,1) without constant, fitted by exact Gaussian maximum likelihood.

The differenced series d_t = phi d_(t-1) + e_t + theta e_(t-1) is written in
state-space form (state ``(d_t, theta e_t)``) and its likelihood evaluated by
the Kalman filter with the stationary initial covariance; the innovation
variance is profiled out.  ``phi`` and ``theta`` are searched in (-1, 1)
through a tanh transform: a coarse grid picks the start and Nelder-Mead
refines it.  Forecasts take the filtered state forward; the h-step variance of
the integrated series is sigma^2 times the sum of squared cumulative
psi-weights (Box and Jenkins).

This runs inside one Spark task per series (``applyInPandas``); it is small
NumPy code over a few hundred weekly points.
"""

from __future__ import annotations

import math

import numpy as np

Z_95 = 1.959964
_GRID = np.linspace(-0.9, 0.9, 7)


class FitError(ValueError):
    pass


def _filter(d: np.ndarray, phi: float, theta: float):
    """Kalman filter of the state (d_t, theta e_t), in units of sigma^2.

    With T = [[phi, 1], [0, 0]] and Q = [[1, theta], [theta, theta^2]] the
    predicted covariance keeps p01 = theta and p11 = theta^2 at every step and
    the predicted second state is 0, so only the predicted d and its variance
    p00 are carried; p00 starts at the stationary variance of d_t.
    """
    if abs(phi) >= 1.0:
        raise FitError("non-stationary phi")
    p00 = (1.0 + 2.0 * phi * theta + theta * theta) / (1.0 - phi * phi)
    p01, p11 = theta, theta * theta
    a0 = 0.0
    ssq = logdet = 0.0
    for x in d:
        f = p00
        if not f > 1e-12:
            raise FitError("singular prediction variance")
        v = x - a0
        ssq += v * v / f
        logdet += math.log(f)
        k0 = (phi * p00 + p01) / f
        a0 = phi * a0 + k0 * v
        p00 = phi * phi * p00 + 2.0 * phi * p01 + p11 + 1.0 - k0 * k0 * f
    return ssq, logdet, a0


def neg_loglik(d: np.ndarray, phi: float, theta: float) -> float:
    ssq, logdet, _ = _filter(d, phi, theta)
    n = len(d)
    sigma2 = ssq / n
    if not (sigma2 > 0 and math.isfinite(sigma2)):
        raise FitError("zero or non-finite variance")
    return 0.5 * (n * (math.log(2 * math.pi * sigma2) + 1.0) + logdet)


def _objective(d, z):
    phi, theta = math.tanh(z[0]), math.tanh(z[1])
    try:
        return neg_loglik(d, phi, theta)
    except (FitError, np.linalg.LinAlgError, FloatingPointError):
        return math.inf


def _nelder_mead(f, x0, step=0.3, tol=1e-8, max_iter=500):
    pts = [np.asarray(x0, float)]
    for i in range(len(x0)):
        x = np.asarray(x0, float).copy()
        x[i] += step
        pts.append(x)
    vals = [f(x) for x in pts]
    for it in range(max_iter):
        order = np.argsort(vals)
        pts = [pts[i] for i in order]
        vals = [vals[i] for i in order]
        if abs(vals[-1] - vals[0]) <= tol * (abs(vals[0]) + tol) and it > 5:
            return pts[0], vals[0], True
        centroid = np.mean(pts[:-1], axis=0)
        xr = centroid + (centroid - pts[-1])
        fr = f(xr)
        if fr < vals[0]:
            xe = centroid + 2.0 * (centroid - pts[-1])
            fe = f(xe)
            pts[-1], vals[-1] = (xe, fe) if fe < fr else (xr, fr)
        elif fr < vals[-2]:
            pts[-1], vals[-1] = xr, fr
        else:
            xc = centroid + 0.5 * (pts[-1] - centroid)
            fc = f(xc)
            if fc < vals[-1]:
                pts[-1], vals[-1] = xc, fc
            else:
                pts = [pts[0] + 0.5 * (p - pts[0]) for p in pts]
                vals = [f(p) for p in pts]
    return pts[0], vals[0], False


def fit(y: np.ndarray):
    """(phi, theta, sigma2, filtered state) for the level series ``y``."""
    y = np.asarray(y, float)
    if len(y) < 4 or not np.all(np.isfinite(y)):
        raise FitError("series too short or not finite")
    d = np.diff(y)
    scale = float(np.std(d))
    if not scale > 0:
        raise FitError("constant differences")
    d = d / scale
    best = min(((_objective(d, (math.atanh(p), math.atanh(q))), p, q) for p in _GRID for q in _GRID))
    if not math.isfinite(best[0]):
        raise FitError("no finite likelihood")
    z, val, converged = _nelder_mead(lambda z: _objective(d, z), (math.atanh(best[1]), math.atanh(best[2])))
    if not converged or not math.isfinite(val):
        raise FitError("optimizer did not converge")
    phi, theta = math.tanh(z[0]), math.tanh(z[1])
    if abs(phi) >= 1 - 1e-9 or abs(theta) >= 1 - 1e-9:
        raise FitError("estimate on the boundary")
    ssq, _, state = _filter(d, phi, theta)
    sigma2 = ssq / len(d) * scale * scale
    if not (sigma2 > 0 and math.isfinite(sigma2)):
        raise FitError("zero or non-finite variance")
    return phi, theta, sigma2, state * scale


def forecast(y: np.ndarray, horizon: int = 12):
    """Mean, lower and upper (95%) for the next ``horizon`` levels; lower is
    clamped at 0, or at the mean where that is negative.  Raises ``FitError`` when the fit fails."""
    phi, theta, sigma2, state = fit(y)
    level = float(y[-1])
    means, lows, highs = [], [], []
    step = float(state)
    psi_sq = 0.0
    for h in range(1, horizon + 1):
        level += step
        step *= phi
        j = h - 1
        psi = 1.0 + (phi + theta) * (1.0 - phi ** j) / (1.0 - phi) if j > 0 else 1.0
        psi_sq += psi * psi
        se = math.sqrt(sigma2 * psi_sq)
        if not math.isfinite(se) or not math.isfinite(level):
            raise FitError("non-finite forecast")
        means.append(level)
        lows.append(min(level, max(0.0, level - Z_95 * se)))
        highs.append(level + Z_95 * se)
    return means, lows, highs, (phi, theta, sigma2)
