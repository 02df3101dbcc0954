"""The fixed KPI record: 68 source columns, their snake_case names and types.

A KPI export is a CSV whose columns bind by position. The source header names
below are the exact names written by the network's performance export (and
expected back in index documents); the snake_case names are what the library
uses everywhere else. One source name starts with a space and one holds a dot,
which is why every column is renamed on the way in and restored on the way out.
"""

from __future__ import annotations

from pyspark.sql import types as T

# (source header name, our column name, type) in file order.
# "s" is a string column, "d" a double column.
KPI_COLUMNS: list[tuple[str, str, str]] = [
    ("Date", "date_raw", "s"),
    ("eNodeB Name", "enodeb_name", "s"),
    (" Frequency band", "frequency_band", "d"),
    ("Cell FDD TDD Indication", "duplex_mode", "s"),
    ("Cell Name", "cell_name", "s"),
    ("Downlink EARFCN", "dl_earfcn", "d"),
    ("Downlink bandwidth", "dl_bandwidth", "s"),
    ("LTECell Tx and Rx Mode", "tx_rx_mode", "s"),
    ("LocalCell Id", "local_cell_id", "d"),
    ("eNodeB Function Name", "enodeb_function_name", "s"),
    ("Latitude", "latitude", "d"),
    ("Longitude", "longitude", "d"),
    ("Integrity", "integrity", "s"),
    ("FT_AVE 4G/LTE DL USER THRPUT without Last TTI(ALL) (KBPS)(kbit/s)", "dl_user_thrput_no_last_tti", "d"),
    ("FT_AVERAGE NB OF USERS (UEs RRC CONNECTED)", "avg_users", "d"),
    ("FT_PHYSICAL RESOURCE BLOCKS LOAD DL(%)", "prb_load_dl", "d"),
    ("FT_PHYSICAL RESOURCE BLOCKS LOAD UL", "prb_load_ul", "d"),
    ("FT_4G/LTE DL TRAFFIC VOLUME (GBYTES)", "dl_traffic_gb", "d"),
    ("FT_4G/LTE DL&UL TRAFFIC VOLUME (GBYTES)", "total_traffic_gb", "d"),
    ("FT_4G/LTE UL TRAFFIC VOLUME (GBYTES)", "ul_traffic_gb", "d"),
    ("FT_4G/LTE CONGESTED CELLS RATE", "congested_cells_rate", "d"),
    ("FT_4G/LTE CALL SETUP SUCCESS RATE", "call_setup_sr", "d"),
    ("FT_4G/LTE AVERAGE REPORTED CQI", "avg_cqi", "d"),
    ("FT_4G/LTE PAGING DISCARD RATE", "paging_discard_rate", "d"),
    ("FT_4G/LTE RADIO DOWNLINK DELAY(ms)", "dl_delay_ms", "d"),
    ("FT_4G/LTE VOLTE TRAFFIC VOLUME (GBYTES)", "volte_traffic_gb", "d"),
    ("FT_AVE 4G/LTE DL USER THRPUT (ALL) (KBPS)(kB/s)", "dl_user_thrput", "d"),
    ("FT_AVE 4G/LTE DL THRPUT (ALL) (KBITS/SEC)", "dl_thrput", "d"),
    ("FT_AVERAGE NB OF CA UEs RRC CONNECTED(number)", "avg_ca_users", "d"),
    ("FT_AVERAGE NUMBER OF UE QUEUED DL", "avg_ue_queued_dl", "d"),
    ("FT_AVERAGE NUMBER OF UE QUEUED UL", "avg_ue_queued_ul", "d"),
    ("FT_S1 SUCCESS RATE", "s1_sr", "d"),
    ("FT_UL.Interference", "ul_interference", "d"),
    ("Average Nb of e-RAB per UE", "avg_erab_per_ue", "d"),
    ("Average Nb of PRB used per Ue", "avg_prb_per_ue", "d"),
    ("Average Nb of Used PRB for SRB", "avg_prb_for_srb", "d"),
    ("FT_AVERAGE NUMBER OF UE SCHEDULED PER ACTIVE TTI DL (FDD)(number)", "avg_ue_per_tti_dl", "d"),
    ("FT_AVERAGE NUMBER OF UE SCHEDULED PER ACTIVE TTI UL (TDD)", "avg_ue_per_tti_ul", "d"),
    ("FT_CS FALLBACK SUCCESS RATE (4G SIDE ONLY)", "csfb_sr", "d"),
    ("FT_CS FALLBACK TO WCDMA RATIO", "csfb_wcdma_ratio", "d"),
    ("FT_ERAB SETUP SUCCESS RATE", "erab_setup_sr", "d"),
    ("FT_ERAB SETUP SUCCESS RATE (ALL)(%)", "erab_setup_sr_all", "d"),
    ("FT_ERAB SETUP SUCCESS RATE (init)", "erab_setup_sr_init", "d"),
    ("FT_RRC SUCCESS RATE", "rrc_sr", "d"),
    ("Nb e-RAB Setup Fail", "erab_setup_fail", "d"),
    ("Nb HO fail to GERAN", "ho_fail_geran", "d"),
    ("Nb HO fail to UTRA FDD", "ho_fail_utra_fdd", "d"),
    ("Nb initial e-RAB Setup Fail", "init_erab_setup_fail", "d"),
    ("Nb initial e-RAB Setup Succ", "init_erab_setup_succ", "d"),
    ("Nb initial e-RAB Sucess rate(%)", "init_erab_sr", "d"),
    ("Nb of HO over S1 for e-RAB Fail", "ho_s1_fail", "d"),
    ("Nb of HO over S1 for e-RAB Req", "ho_s1_req", "d"),
    ("Nb of HO over S1 for e-RAB Succ", "ho_s1_succ", "d"),
    ("Nb of HO over X2 for e-RAB Fail", "ho_x2_fail", "d"),
    ("Nb of HO over X2 for e-RAB Succ", "ho_x2_succ", "d"),
    ("Nb of RRC connection release", "rrc_release", "d"),
    ("Nb S1 Add e-RAB Setup fail", "s1_add_erab_setup_fail", "d"),
    ("RRC Emergency SR", "rrc_emergency_sr", "d"),
    ("RRC High Priority SR(%)", "rrc_high_priority_sr", "d"),
    ("RRC MOC SR(%)", "rrc_moc_sr", "d"),
    ("RRC MTC SR(%)", "rrc_mtc_sr", "d"),
    ("RRC Succ rate(%)", "rrc_succ_rate", "d"),
    ("CSFB failure rate(%)", "csfb_failure_rate", "d"),
    ("E-RAB Resource Congestion Rate(%)", "erab_congestion_rate", "d"),
    ("RRC Resource Congestion Rate(%)", "rrc_congestion_rate", "d"),
    ("Average TA", "avg_ta", "d"),
    ("AVE 4G/LTE UL USER THRPUT without Last TTI (Kbps)", "ul_user_thrput_no_last_tti", "d"),
    ("Governorate", "governorate", "s"),
]

N_FIELDS = len(KPI_COLUMNS)
SOURCE_NAMES = [src for src, _, _ in KPI_COLUMNS]
COLUMN_NAMES = [name for _, name, _ in KPI_COLUMNS]
DOUBLE_COLUMNS = [name for _, name, kind in KPI_COLUMNS if kind == "d"]
STRING_COLUMNS = [name for _, name, kind in KPI_COLUMNS if kind == "s"]
COORDINATE_COLUMNS = ["latitude", "longitude"]
# Every double except the coordinates, which have their own fill rule.
KPI_METRIC_COLUMNS = [c for c in DOUBLE_COLUMNS if c not in COORDINATE_COLUMNS]
SOURCE_NAME_OF = {name: src for src, name, _ in KPI_COLUMNS}


def kpi_schema() -> T.StructType:
    """The typed 68-column record under snake_case names."""
    return T.StructType(
        [
            T.StructField(name, T.DoubleType() if kind == "d" else T.StringType(), True)
            for _, name, kind in KPI_COLUMNS
        ]
    )


def kpi_string_schema_ddl() -> str:
    """All 68 columns as strings, for parsing before our own typed casts."""
    return ", ".join(f"`{name}` STRING" for name in COLUMN_NAMES)


LOCATION_TYPE = T.StructType(
    [T.StructField("lat", T.DoubleType(), True), T.StructField("lon", T.DoubleType(), True)]
)
