"""The three raw feeds' fixed column lists, in feed order.

Every feed column is nullable text and binds by position. The telemetry
feed's lens and deflector columns really do run 2, 1, 4, 3.
"""

from __future__ import annotations

from pyspark.sql.types import StringType, StructField, StructType

# Activity-plan feed: ten text columns in feed order.
PLAN_COLUMNS = [
    "start_time_utc", "duration", "date", "team", "spass_type", "target",
    "request_name", "library_definition", "title", "description",
]

# Ion-mass-spectrometer telemetry feed: 76 text columns in feed order.
INMS_COLUMNS = [
    "sclk", "uttime", "target", "time_ca", "targ_pos_x", "targ_pos_y", "targ_pos_z",
    "source", "data_reliability", "table_set_id", "coadd_cnt", "osp_fil_1_status",
    "oss_fil_2_status", "csp_fil_3_status", "css_fil_4_status", "seq_table", "cyc_num",
    "cyc_table", "scan_num", "trap_table", "sw_table", "mass_table", "focus_table",
    "da_table", "velocity_comp", "ipnum", "mass_per_charge", "os_lens2", "os_lens1",
    "os_lens4", "os_lens3", "qp_lens2", "qp_lens1", "qp_lens4", "qp_lens3", "qp_bias",
    "ion_defl2", "ion_defl1", "ion_defl4", "ion_defl3", "top_plate", "p_energy", "alt_t",
    "view_dir_t_x", "view_dir_t_y", "view_dir_t_z", "sc_pos_t_x", "sc_pos_t_y",
    "sc_pos_t_z", "sc_vel_t_x", "sc_vel_t_y", "sc_vel_t_z", "sc_vel_t_scx",
    "sc_vel_t_scy", "sc_vel_t_scz", "lst_t", "sza_t", "ss_long_t", "distance_s",
    "view_dir_s_x", "view_dir_s_y", "view_dir_s_z", "sc_pos_s_x", "sc_pos_s_y",
    "sc_pos_s_z", "sc_vel_s_x", "sc_vel_s_y", "sc_vel_s_z", "lst_s", "sza_s",
    "ss_long_s", "sc_att_angle_ra", "sc_att_angle_dec", "sc_att_angle_tw",
    "c1counts", "c2counts",
]

# Dust-analyser impact feed: 15 text columns in feed order.
CDA_COLUMNS = [
    "event_id", "impact_event_time", "impact_event_julian_date", "qp_amplitude",
    "qi_amplitude", "qt_amplitude", "qc_amplitude", "spacecraft_sun_distance",
    "spacecraft_saturn_distance", "spacecraft_x_velocity", "spacecraft_y_velocity",
    "spacecraft_z_velocity", "counter_number", "particle_mass", "particle_charge",
]

FEEDS = {"master_plan": PLAN_COLUMNS, "inms": INMS_COLUMNS, "cda": CDA_COLUMNS}

# Telemetry columns shown when a job returns telemetry rows.
INMS_SHOWN = ["sclk", "uttime", "target", "time_ca", "alt_t"]


def text_schema(columns: list[str]) -> StructType:
    """All-text schema for a feed."""
    return StructType([StructField(c, StringType(), True) for c in columns])
