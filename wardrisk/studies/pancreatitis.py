"""The built-in study: acute kidney injury within 7 days among ICU patients with acute pancreatitis."""

from wardrisk.studies.definition import (
    CodeRule,
    CodeSet,
    Measurement,
    OutcomeRule,
    Study,
    TimeWindow,
)

# Vital sign features, by chartevents item ID.
VITALS = (
    Measurement("heart_rate_mean", "chartevents", "mean", (220045,)),
    Measurement("sbp_mean", "chartevents", "mean", (220179,)),
    Measurement("dbp_mean", "chartevents", "mean", (220180,)),
    Measurement("mbp_mean", "chartevents", "mean", (220181,)),
    Measurement("resp_rate_mean", "chartevents", "mean", (220210,)),
    Measurement("temperature_mean", "chartevents", "mean", (223761,)),
    Measurement("spo2_mean", "chartevents", "mean", (220277,)),
)

# Includes all fluid output, not just urine.
OUTPUT = Measurement("urineoutput_24hr", "outputevents", "sum")

# Lab features, by labevents item ID: blood count, renal function, chemistry, coagulation and liver function.
LABS = (
    Measurement("wbc_max", "labevents", "max", (51301,)),
    Measurement("hematocrit_max", "labevents", "max", (51221,)),
    Measurement("hemoglobin_max", "labevents", "max", (51222,)),
    Measurement("platelets_max", "labevents", "max", (51265,)),
    Measurement("creatinine_max", "labevents", "max", (50912,)),
    Measurement("bun_max", "labevents", "max", (51006,)),
    Measurement("aniongap_min", "labevents", "min", (50868,)),
    Measurement("bicarbonate_max", "labevents", "max", (50882,)),
    Measurement("calcium_max", "labevents", "max", (50893,)),
    Measurement("chloride_max", "labevents", "max", (50902,)),
    Measurement("glucose_max", "labevents", "max", (50931, 50809)),
    Measurement("sodium_max", "labevents", "max", (50983,)),
    Measurement("potassium_max", "labevents", "max", (50971,)),
    Measurement("inr_max", "labevents", "max", (51237,)),
    Measurement("pt_max", "labevents", "max", (51274,)),
    Measurement("ptt_max", "labevents", "max", (51275,)),
    Measurement("alt_max", "labevents", "max", (50861,)),
    Measurement("ast_max", "labevents", "max", (50878,)),
    Measurement("alp_max", "labevents", "max", (50863,)),
    Measurement("bilirubin_total_max", "labevents", "max", (50885,)),
)

# ICD-9 and ICD-10 prefixes for each comorbidity. This is a short study-specific list, not a standard index.
COMORBIDITIES = (
    CodeSet.of_prefixes("myocardial_infarct", "410", "412", "I21", "I22"),
    CodeSet.of_prefixes("congestive_heart_failure", "428", "I50"),
    CodeSet.of_prefixes("peripheral_vascular_disease", "4439", "I739"),
    CodeSet.of_prefixes("cerebrovascular_disease", "430", "I60"),
    CodeSet.of_prefixes("dementia", "290", "F00"),
    CodeSet.of_prefixes("chronic_pulmonary_disease", "49", "J44"),
    CodeSet.of_prefixes("rheumatic_disease", "710", "M05"),
    CodeSet.of_prefixes("peptic_ulcer_disease", "531", "K25"),
    CodeSet.of_prefixes("mild_liver_disease", "571", "K70"),
    CodeSet.of_prefixes("severe_liver_disease", "572", "K72"),
    CodeSet.of_prefixes("diabetes", "250", "E11"),
    CodeSet.of_prefixes("paraplegia", "344", "G82"),
    CodeSet.of_prefixes("malignant_cancer", "19", "C7"),
    CodeSet.of_prefixes("aids", "042", "B20"),
)

# KDIGO creatinine criteria, applied to the two serum creatinine items (mg/dL).
KIDNEY_INJURY = OutcomeRule(
    label="aki_outcome",
    baseline="baseline_scr",
    items=(50912, 227427),
    baseline_window=TimeWindow(-7 * 24, 24),
    followup_window=TimeWindow(0, 7 * 24),
    min_rise=0.3,
    lookback_hours=48,
    min_ratio=1.5,
)

# The cohort includes acute pancreatitis diagnoses and excludes chronic kidney disease.
STUDY = Study(
    name="pancreatitis",
    inclusion=CodeSet(
        "pancreatitis",
        (CodeRule("5770", version=9, exact=True), CodeRule("K85", version=10)),
    ),
    exclusion=CodeSet(
        "kidney_disease", (CodeRule("585", version=9), CodeRule("N18", version=10))
    ),
    min_age=18,
    min_stay_hours=24,
    outcome=KIDNEY_INJURY,
    feature_window=TimeWindow(0, 24),
    measurements=(*VITALS, OUTPUT, *LABS),
    comorbidities=COMORBIDITIES,
)

LABEL = KIDNEY_INJURY.label
