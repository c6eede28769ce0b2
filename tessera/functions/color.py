"""Colour spaces and perceptual colour difference as Column expressions.

* HSV with H in [0, 360) and S, V in [0, 100]; grey has H = 0; when channels tie for the
  maximum, red wins over green and green over blue.
* sRGB (0..255) to CIE L*a*b* under the D65 white point, using the standard sRGB transfer curve
  and the sRGB-to-XYZ matrix.
* CIEDE2000 colour difference (Sharma, Wu and Dalal, 2005) with unit weighting factors.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rgb_to_hsv(r: Column, g: Column, b: Column) -> tuple[Column, Column, Column]:
    """(h, s, v) of 0..255 channels."""
    r, g, b = r.cast("double"), g.cast("double"), b.cast("double")
    mx, mn = F.greatest(r, g, b), F.least(r, g, b)
    span = mx - mn
    v = mx / 255.0 * 100.0
    s = F.when(mx == 0, F.lit(0.0)).otherwise(span / mx * 100.0)
    h = (F.when(span == 0, F.lit(0.0))
         .when(r == mx, F.pmod(60.0 * (g - b) / span, F.lit(360.0)))
         .when(g == mx, 60.0 * (b - r) / span + 120.0)
         .otherwise(60.0 * (r - g) / span + 240.0))
    return h, s, v


# sRGB (linear) to XYZ matrix and the D65 reference white.
_SRGB_TO_XYZ = [
    (0.4124564, 0.3575761, 0.1804375),
    (0.2126729, 0.7151522, 0.0721750),
    (0.0193339, 0.1191920, 0.9503041),
]
_D65_WHITE = (0.95047, 1.00000, 1.08883)
_EPS = (6.0 / 29.0) ** 3


def _linear(c: Column) -> Column:
    c = c.cast("double") / 255.0
    return F.when(c <= 0.04045, c / 12.92).otherwise(F.pow((c + 0.055) / 1.055, 2.4))


def _f(t: Column) -> Column:
    return F.when(t > _EPS, F.pow(t, 1.0 / 3.0)).otherwise(t / (3 * (6.0 / 29.0) ** 2) + 4.0 / 29.0)


def rgb_to_lab(r: Column, g: Column, b: Column) -> tuple[Column, Column, Column]:
    """CIE L*a*b* (D65) of 0..255 sRGB channels."""
    lin = [_linear(r), _linear(g), _linear(b)]
    xyz = [sum((k * c for k, c in zip(row, lin)), F.lit(0.0)) / w for row, w in zip(_SRGB_TO_XYZ, _D65_WHITE)]
    fx, fy, fz = (_f(c) for c in xyz)
    return 116.0 * fy - 16.0, 500.0 * (fx - fy), 200.0 * (fy - fz)


def lab_array(r: np.ndarray, g: np.ndarray, b: np.ndarray) -> np.ndarray:
    """:func:`rgb_to_lab` of whole arrays of channels, one row per pixel."""
    c = np.stack([r, g, b], axis=1) / 255.0
    linear = np.where(c <= 0.04045, c / 12.92, ((c + 0.055) / 1.055) ** 2.4)
    t = linear @ np.array(_SRGB_TO_XYZ).T / np.array(_D65_WHITE)
    fx, fy, fz = np.where(t > _EPS, np.cbrt(t), t / (3 * (6.0 / 29.0) ** 2) + 4.0 / 29.0).T
    return np.stack([116.0 * fy - 16.0, 500.0 * (fx - fy), 200.0 * (fy - fz)], axis=1)


def _deg(x: Column) -> Column:
    return F.degrees(x)


def _cos_deg(x: Column) -> Column:
    return F.cos(F.radians(x))


def ciede2000(l1: Column, a1: Column, b1: Column, l2: Column, a2: Column, b2: Column) -> Column:
    """CIEDE2000 difference between two L*a*b* colours."""
    c1 = F.sqrt(a1 * a1 + b1 * b1)
    c2 = F.sqrt(a2 * a2 + b2 * b2)
    cbar7 = F.pow((c1 + c2) / 2.0, 7)
    g = 0.5 * (1.0 - F.sqrt(cbar7 / (cbar7 + 25.0 ** 7)))
    a1p, a2p = (1.0 + g) * a1, (1.0 + g) * a2
    c1p = F.sqrt(a1p * a1p + b1 * b1)
    c2p = F.sqrt(a2p * a2p + b2 * b2)

    def hue(bb: Column, ap: Column) -> Column:
        return F.when((bb == 0) & (ap == 0), F.lit(0.0)).otherwise(F.pmod(_deg(F.atan2(bb, ap)), F.lit(360.0)))

    h1p, h2p = hue(b1, a1p), hue(b2, a2p)
    dlp = l2 - l1
    dcp = c2p - c1p
    zero_c = (c1p * c2p) == 0
    diff = h2p - h1p
    dhp = (F.when(zero_c, F.lit(0.0)).when(F.abs(diff) <= 180, diff)
           .when(diff > 180, diff - 360.0).otherwise(diff + 360.0))
    dHp = 2.0 * F.sqrt(c1p * c2p) * F.sin(F.radians(dhp / 2.0))
    lbar = (l1 + l2) / 2.0
    cbarp = (c1p + c2p) / 2.0
    hsum = h1p + h2p
    hbar = (F.when(zero_c, hsum).when(F.abs(h1p - h2p) <= 180, hsum / 2.0)
            .when(hsum < 360, (hsum + 360.0) / 2.0).otherwise((hsum - 360.0) / 2.0))
    t = (1.0 - 0.17 * _cos_deg(hbar - 30.0) + 0.24 * _cos_deg(2.0 * hbar)
         + 0.32 * _cos_deg(3.0 * hbar + 6.0) - 0.20 * _cos_deg(4.0 * hbar - 63.0))
    dtheta = 30.0 * F.exp(-F.pow((hbar - 275.0) / 25.0, 2))
    cbarp7 = F.pow(cbarp, 7)
    rc = 2.0 * F.sqrt(cbarp7 / (cbarp7 + 25.0 ** 7))
    lm50 = F.pow(lbar - 50.0, 2)
    sl = 1.0 + 0.015 * lm50 / F.sqrt(20.0 + lm50)
    sc = 1.0 + 0.045 * cbarp
    sh = 1.0 + 0.015 * cbarp * t
    rt = -F.sin(F.radians(2.0 * dtheta)) * rc
    tl, tc, th = dlp / sl, dcp / sc, dHp / sh
    return F.sqrt(tl * tl + tc * tc + th * th + rt * tc * th)


def with_ciede2000(df: DataFrame, lab1: tuple[str, str, str], lab2: tuple[str, str, str], out: str) -> DataFrame:
    """Add ``out`` = CIEDE2000 difference between two L*a*b* colours held in named columns.

    The formula reuses its intermediate terms many times; written as one nested Column it grows
    exponentially with the size of its inputs.  Here every intermediate term is a named column
    of a projection stage, so each is computed once per row and the plan stays small.
    """
    l1, a1, b1 = (F.col(c).cast("double") for c in lab1)
    l2, a2, b2 = (F.col(c).cast("double") for c in lab2)
    c = F.col
    st = df.withColumns({"__de_l1": l1, "__de_a1": a1, "__de_b1": b1, "__de_l2": l2, "__de_a2": a2, "__de_b2": b2})
    st = st.withColumn("__de_cbar7", F.pow((F.sqrt(c("__de_a1") ** 2 + c("__de_b1") ** 2)
                                            + F.sqrt(c("__de_a2") ** 2 + c("__de_b2") ** 2)) / 2.0, 7))
    st = st.withColumn("__de_g", 0.5 * (1.0 - F.sqrt(c("__de_cbar7") / (c("__de_cbar7") + 25.0 ** 7))))
    st = st.withColumns({"__de_a1p": (1.0 + c("__de_g")) * c("__de_a1"), "__de_a2p": (1.0 + c("__de_g")) * c("__de_a2")})

    def hue(bb: Column, ap: Column) -> Column:
        return F.when((bb == 0) & (ap == 0), F.lit(0.0)).otherwise(F.pmod(F.degrees(F.atan2(bb, ap)), F.lit(360.0)))

    st = st.withColumns({
        "__de_c1p": F.sqrt(c("__de_a1p") ** 2 + c("__de_b1") ** 2),
        "__de_c2p": F.sqrt(c("__de_a2p") ** 2 + c("__de_b2") ** 2),
        "__de_h1p": hue(c("__de_b1"), c("__de_a1p")), "__de_h2p": hue(c("__de_b2"), c("__de_a2p"))})
    zero_c = (c("__de_c1p") * c("__de_c2p")) == 0
    diff = c("__de_h2p") - c("__de_h1p")
    hsum = c("__de_h1p") + c("__de_h2p")
    st = st.withColumns({
        "__de_dhp": (F.when(zero_c, F.lit(0.0)).when(F.abs(diff) <= 180, diff)
                     .when(diff > 180, diff - 360.0).otherwise(diff + 360.0)),
        "__de_cbarp": (c("__de_c1p") + c("__de_c2p")) / 2.0,
        "__de_lm50": F.pow((c("__de_l1") + c("__de_l2")) / 2.0 - 50.0, 2),
        "__de_hbar": (F.when(zero_c, hsum).when(F.abs(c("__de_h1p") - c("__de_h2p")) <= 180, hsum / 2.0)
                      .when(hsum < 360, (hsum + 360.0) / 2.0).otherwise((hsum - 360.0) / 2.0))})
    hbar = c("__de_hbar")
    st = st.withColumns({
        "__de_t": (1.0 - 0.17 * _cos_deg(hbar - 30.0) + 0.24 * _cos_deg(2.0 * hbar)
                   + 0.32 * _cos_deg(3.0 * hbar + 6.0) - 0.20 * _cos_deg(4.0 * hbar - 63.0)),
        "__de_dtheta": 30.0 * F.exp(-F.pow((hbar - 275.0) / 25.0, 2)),
        "__de_rc": 2.0 * F.sqrt(F.pow(c("__de_cbarp"), 7) / (F.pow(c("__de_cbarp"), 7) + 25.0 ** 7)),
        "__de_tl": (c("__de_l2") - c("__de_l1")) / (1.0 + 0.015 * c("__de_lm50") / F.sqrt(20.0 + c("__de_lm50"))),
        "__de_tc": (c("__de_c2p") - c("__de_c1p")) / (1.0 + 0.045 * c("__de_cbarp")),
        "__de_dHp": 2.0 * F.sqrt(c("__de_c1p") * c("__de_c2p")) * F.sin(F.radians(c("__de_dhp") / 2.0))})
    st = st.withColumns({
        "__de_th": c("__de_dHp") / (1.0 + 0.015 * c("__de_cbarp") * c("__de_t")),
        "__de_rt": -F.sin(F.radians(2.0 * c("__de_dtheta"))) * c("__de_rc")})
    st = st.withColumn(out, F.sqrt(c("__de_tl") ** 2 + c("__de_tc") ** 2 + c("__de_th") ** 2
                                   + c("__de_rt") * c("__de_tc") * c("__de_th")))
    return st.drop(*[n for n in st.columns if n.startswith("__de_")])


# Exact sines and cosines of the six rotation angles 30°, 60°, ..., 180°, so that points lying
# exactly half a pixel from the rotated centre line round the same way on every platform.
ROTATIONS = [
    (30, 0.5, math.sqrt(3) / 2), (60, math.sqrt(3) / 2, 0.5), (90, 1.0, 0.0),
    (120, math.sqrt(3) / 2, -0.5), (150, 0.5, -math.sqrt(3) / 2), (180, 0.0, -1.0),
]
