"""Default measure ids for reports and models."""

AMI_MORTALITY = "COMPLICATIONS_AND_DEATHS__MORT_30_AMI"
HF_MORTALITY = "COMPLICATIONS_AND_DEATHS__MORT_30_HF"
COPD_MORTALITY = "COMPLICATIONS_AND_DEATHS__MORT_30_COPD"
STROKE_MORTALITY = "COMPLICATIONS_AND_DEATHS__MORT_30_STK"
PNEUMONIA_MORTALITY = "COMPLICATIONS_AND_DEATHS__MORT_30_PNEU"

CLABSI_RATIO = "HAIS__HAI_1_SIR"
CAUTI_RATIO = "HAIS__HAI_2_SIR"
MRSA_RATIO = "HAIS__HAI_5_SIR"

TOTAL_HAC_SCORE = "HAC_REDUCTION_PROGRAM__TOTAL_HAC_SCORE"

AMI_MORTALITY_2011 = "LEGACY2011_MORTALITY_HEART_ATTACK"
HF_MORTALITY_2011 = "LEGACY2011_MORTALITY_HEART_FAILURE"
PNEUMONIA_MORTALITY_2011 = "LEGACY2011_MORTALITY_PNEUMONIA"
RATES_2011 = (
    AMI_MORTALITY_2011,
    HF_MORTALITY_2011,
    PNEUMONIA_MORTALITY_2011,
    "LEGACY2011_READMISSION_HEART_ATTACK",
    "LEGACY2011_READMISSION_HEART_FAILURE",
    "LEGACY2011_READMISSION_PNEUMONIA",
)

AMI_MORTALITY_2022 = "ARCHIVE2022_MORT_30_AMI"
HF_MORTALITY_2022 = "ARCHIVE2022_MORT_30_HF"

# Headline measures, keyed by their column name in wide-format output.
MORTALITY_RATES = {
    "ami_mortality": AMI_MORTALITY,
    "hf_mortality": HF_MORTALITY,
    "copd_mortality": COPD_MORTALITY,
    "stroke_mortality": STROKE_MORTALITY,
}
INFECTION_RATIOS = {
    "clabsi_sir": CLABSI_RATIO,
    "cauti_sir": CAUTI_RATIO,
    "mrsa_sir": MRSA_RATIO,
}
HEADLINE_MEASURES = {**MORTALITY_RATES, **INFECTION_RATIOS}

MORTALITY_RATE_IDS = tuple(MORTALITY_RATES.values())
INFECTION_RATIO_IDS = tuple(INFECTION_RATIOS.values())
HEADLINE_IDS = tuple(HEADLINE_MEASURES.values())

# The (2011, 2026) mortality measure ids for each condition.
ERA_MEASURE_PAIRS = {
    "heart_attack": (AMI_MORTALITY_2011, AMI_MORTALITY),
    "heart_failure": (HF_MORTALITY_2011, HF_MORTALITY),
    "pneumonia": (PNEUMONIA_MORTALITY_2011, PNEUMONIA_MORTALITY),
}
