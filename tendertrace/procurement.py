"""Configuration, activity names and column names for the procurement preset."""

from tendertrace.config import load_config

PROCUREMENT = load_config("procurement")
LIFECYCLE = PROCUREMENT.log.lifecycle
THRESHOLDS = PROCUREMENT.thresholds
# Reference tables for firms, work categories and buyers. These produce no events.
REGISTERS = ("economic_operator", "work_category", "contracting_authorities")

# Activities, in lifecycle order.
NOTICE = "TENDER_NOTICE"
EU_PUBLICATION = "PUBLICATIONS-EU"
NATIONAL_PUBLICATION = "PUBLICATIONS-IT"
AWARD = "AWARDS"
CONTRACT_START = "CONTRACT_START"
SUBCONTRACT = "SUBCONTRACTS"
PROGRESS = "PROGRESS_STATES"
SUSPENSION = "SUSPENSIONS"
REPRISE = "REPRISE"
VARIANT = "VARIANTS"
CONTRACT_END = "CONTRACT_END"
TESTING = "TESTING"

# The standard tender lifecycle, as a process tree.
_CONTRACT_SUBTREE = [
    "sequence",
    CONTRACT_START,
    [
        "parallel",
        ["loop", None, ["choice", SUBCONTRACT, PROGRESS]],
        ["loop", None, ["sequence", SUSPENSION, REPRISE]],
        ["choice", VARIANT, None],
    ],
    CONTRACT_END,
    ["choice", TESTING, None],
]
STANDARD_PROCESS_TREE = [
    "sequence",
    ["loop", NOTICE, None],
    [
        "parallel",
        ["choice", EU_PUBLICATION, None],
        ["choice", NATIONAL_PUBLICATION, None],
        AWARD,
    ],
    ["choice", None, _CONTRACT_SUBTREE],
]

# English aliases for the catalog and log column names.
TENDER = "cig"
FRAMEWORK_TENDER = "cig_accordo_quadro"
LISTED_ID = "cig_ted"
AWARD_ID = "id_aggiudicazione"
BUYER = "cf_amministrazione_appaltante"
FIRM = "codice_fiscale"
CONTRACTING_FIRM = "cf_subappaltante"
TYPE = "oggetto_principale_contratto"
AMOUNT = "importo_lotto"
DIVISION = "cpv_division"
REGION = "sezione_regionale"
PROCEDURE = "cod_tipo_scelta_contraente"
