"""The study definitions the project runs, as parameters.

Every operator takes these as arguments; the presets are only defaults.
"""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class CorrelationCase:
    """A target indicator and the predictors correlated with it."""

    name: str
    target: str
    predictors: tuple[str, ...]

    @property
    def codes(self) -> tuple[str, ...]:
        """Target first, then the predictors, each once."""
        return tuple(dict.fromkeys((self.target,) + tuple(
            p for p in self.predictors if p != self.target)))


# The three correlation cases of the study: case name, target, predictors.
CORRELATION_CASES: tuple[CorrelationCase, ...] = (
    CorrelationCase("case1", "EN.ATM.CO2E.PC", (
        "NY.GDP.PCAP.KD", "SH.DTH.NCOM.ZS", "AG.LND.AGRI.ZS",
        "SH.XPD.PCAP.PP.KD", "SE.TER.ENRR", "SI.POV.2DAY")),
    CorrelationCase("case2", "SP.DYN.LE00.IN", (
        "SL.GDP.PCAP.EM.KD", "SN.ITK.DEFC.ZS", "VC.IHR.PSRC.P5",
        "SH.DYN.NMRT", "SH.DTH.IMRT", "SH.DYN.MORT")),
    CorrelationCase("case3", "SE.ADT.LITR.ZS", (
        "SI.POV.NAHC", "SE.PRM.CMPT.ZS", "SL.TLF.0714",
        "SL.GDP.PCAP.EM.KD", "NY.GDP.PCAP.PP.CD", "SP.DYN.LE00.IN")),
)

# Region whose countries the correlation study covers.
CORRELATION_REGION = "Europe & Central Asia"

# A code the first case once listed as a seventh predictor; the study never
# queried it, but the pairwise matrix of study indicators includes it.
UNUSED_CASE1_PREDICTOR = "SL.UEM.TOTL.NE.ZS"


def case_by_name(name: str, cases=CORRELATION_CASES) -> CorrelationCase:
    for case in cases:
        if case.name == name:
            return case
    raise ValueError(f"unknown correlation case: {name!r}")


def study_codes(cases=CORRELATION_CASES) -> tuple[str, ...]:
    """Every code of the correlation cases, each once, in case order."""
    return tuple(dict.fromkeys(c for case in cases for c in case.codes))


@dataclass(frozen=True)
class RegressionSpec:
    """Label, features and years of the pooled regression study."""

    label: str = "NY.GDP.PCAP.KD"
    # Features as the study lists them; the repeated code counts once.
    features: tuple[str, ...] = (
        "EN.ATM.CO2E.PC", "SH.XPD.PCAP.PP.KD", "AG.LND.AGRI.ZS", "SH.XPD.PCAP.PP.KD",
        "SE.TER.ENRR", "SI.POV.2DAY", "SL.UEM.TOTL.NE.ZS")
    # Fetched with the features: it adds rows to the yearly matrices and enters
    # their yearly means, but is not a feature.
    extra_codes: tuple[str, ...] = ("SH.DTH.NCOM.ZS",)
    # Training years as a multiset: 1971 and 1978 are listed twice and weigh double.
    train_years: tuple[int, ...] = (
        1960, 1965, 1966, 1968, 1971, 1971, 1972, 1976, 1978, 1978, 1980, 1985,
        1988, 1990, 1996, 2000, 2003, 2004, 2005, 2006, 2007, 2008, 2009, 2010, 2011)
    score_years: tuple[int, ...] = (2004, 2005, 2006, 2007, 2008, 2009, 2010, 2011)
    score_region: str | None = "East Asia & Pacific"
    # "zero_mean": gaps become 0, then every 0 takes the yearly column mean;
    # "observed": gaps take the mean of the year's reported values.
    yearly_fill: str = "zero_mean"

    @property
    def distinct_features(self) -> tuple[str, ...]:
        return tuple(dict.fromkeys(f for f in self.features if f != self.label))

    @property
    def matrix_codes(self) -> tuple[str, ...]:
        """Label, features and extra codes, each once: the yearly matrix columns."""
        return tuple(dict.fromkeys((self.label,) + self.distinct_features + self.extra_codes))

    @property
    def scoring_codes(self) -> tuple[str, ...]:
        return tuple(dict.fromkeys(self.distinct_features + self.extra_codes))


REGRESSION = RegressionSpec()


def with_fill(spec: RegressionSpec, yearly_fill: str) -> RegressionSpec:
    return replace(spec, yearly_fill=yearly_fill)

# Inclusive bounds of the years the prediction lookup accepts.
PREDICTION_YEAR_BOUNDS = (2004, 2014)
