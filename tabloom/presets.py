"""Dataset presets: column layouts, roles, vocabularies and spelling maps.

Operators take these as arguments; nothing in the library hard-codes them.
"""

from __future__ import annotations

# Device telemetry: the 83 columns in file order with their storage types.
# "int" is 32-bit, "long" 64-bit, "float" 32-bit floating point.
TELEMETRY_COLUMNS: list[tuple[str, str]] = [
    ("machine_identifier", "string"),
    ("product_name", "string"),
    ("engine_version", "string"),
    ("app_version", "string"),
    ("av_sig_version", "string"),
    ("is_beta", "int"),
    ("rtp_state_bitfield", "int"),
    ("is_sxs_passive_mode", "int"),
    ("default_browsers_identifier", "int"),
    ("av_product_states_identifier", "int"),
    ("av_products_installed", "int"),
    ("av_products_enabled", "int"),
    ("has_tpm", "int"),
    ("country_identifier", "int"),
    ("city_identifier", "int"),
    ("organization_identifier", "int"),
    ("geo_name_identifier", "int"),
    ("locale_english_name_identifier", "int"),
    ("platform", "string"),
    ("processor", "string"),
    ("os_ver", "string"),
    ("os_build", "int"),
    ("os_suite", "int"),
    ("os_platform_sub_release", "string"),
    ("os_build_lab", "string"),
    ("sku_edition", "string"),
    ("is_protected", "int"),
    ("auto_sample_opt_in", "int"),
    ("pua_mode", "string"),
    ("s_mode", "int"),
    ("ie_ver_identifier", "int"),
    ("smart_screen", "string"),
    ("firewall", "int"),
    ("uac_lua_enable", "int"),
    ("census_mdc2_form_factor", "string"),
    ("census_device_family", "string"),
    ("census_oem_name_identifier", "int"),
    ("census_oem_model_identifier", "int"),
    ("census_processor_core_count", "int"),
    ("census_processor_manufacturer_identifier", "int"),
    ("census_processor_model_identifier", "int"),
    ("census_processor_class", "string"),
    ("census_primary_disk_total_capacity", "int"),
    ("census_primary_disk_type_name", "string"),
    ("census_system_volume_total_capacity", "int"),
    ("census_has_optical_disk_drive", "int"),
    ("census_total_physical_ram", "int"),
    ("census_chassis_type_name", "string"),
    ("census_internal_primary_diagonal_display_size_in_inches", "float"),
    ("census_internal_primary_display_resolution_horizontal", "int"),
    ("census_internal_primary_display_resolution_vertical", "int"),
    ("census_power_platform_role_name", "string"),
    ("census_internal_battery_type", "string"),
    ("census_internal_battery_number_of_charges", "long"),
    ("census_os_version", "string"),
    ("census_os_architecture", "string"),
    ("census_os_branch", "string"),
    ("census_os_build_number", "int"),
    ("census_os_build_revision", "int"),
    ("census_os_edition", "string"),
    ("census_os_sku_name", "string"),
    ("census_os_install_type_name", "string"),
    ("census_os_install_language_identifier", "int"),
    ("census_osui_locale_identifier", "int"),
    ("census_oswu_auto_update_options_name", "string"),
    ("census_is_portable_operating_system", "int"),
    ("census_genuine_state_name", "string"),
    ("census_activation_channel", "string"),
    ("census_is_flighting_internal", "int"),
    ("census_is_flights_disabled", "int"),
    ("census_flight_ring", "string"),
    ("census_threshold_opt_in", "int"),
    ("census_firmware_manufacturer_identifier", "int"),
    ("census_firmware_version_identifier", "int"),
    ("census_is_secure_boot_enabled", "int"),
    ("census_is_wim_boot_enabled", "int"),
    ("census_is_virtual_device", "int"),
    ("census_is_touch_enabled", "int"),
    ("census_is_pen_capable", "int"),
    ("census_is_always_on_always_connected_capable", "int"),
    ("wdft_is_gamer", "int"),
    ("wdft_region_identifier", "int"),
    ("has_detections", "int"),
]

TELEMETRY_NAMES: list[str] = [name for name, _ in TELEMETRY_COLUMNS]

# The label: 1 when malware was detected on the device.
TELEMETRY_LABEL = "has_detections"

# The numeric telemetry features; every other column but the label is categorical.
TELEMETRY_NUMERIC: list[str] = [
    "census_processor_core_count",
    "census_primary_disk_total_capacity",
    "census_system_volume_total_capacity",
    "census_total_physical_ram",
    "census_internal_primary_diagonal_display_size_in_inches",
    "census_internal_primary_display_resolution_horizontal",
    "census_internal_primary_display_resolution_vertical",
    "census_internal_battery_number_of_charges",
]

TELEMETRY_CATEGORICAL: list[str] = [
    name for name in TELEMETRY_NAMES if name not in TELEMETRY_NUMERIC and name != TELEMETRY_LABEL
]

TELEMETRY_FEATURES: list[str] = [name for name in TELEMETRY_NAMES if name != TELEMETRY_LABEL]

# Canonical smart_screen values and the exact, case-sensitive spellings mapped to each.
SMART_SCREEN_SYNONYMS: dict[str, list[str]] = {
    "Off": ["off", "of", "OFF", "00000000", "0", "&#x03;"],
    "On": ["ON", "on", "Enabled"],
    "Block": ["BLOCK", "Deny"],
    "RequireAdmin": ["requireadmin", "requireAdmin", "RequiredAdmin"],
    "Prompt": ["Promt", "Promprt", "prompt"],
    "Warn": [""],
}

# Missing protection state is taken to mean "not protected".
TELEMETRY_FILLS: dict[str, int] = {"is_protected": 0}

# Columns whose detection rate is reported level by level.
TARGET_RATE_COLUMNS: list[str] = [
    "census_is_secure_boot_enabled",
    "census_activation_channel",
    "av_products_installed",
    "census_oswu_auto_update_options_name",
]

# (row column, column column) pairs for the two-way detection-rate tables.
TARGET_RATE_PAIRS: list[tuple[str, str]] = [
    ("census_activation_channel", "census_is_secure_boot_enabled"),
    ("engine_version", "smart_screen"),
    ("av_products_installed", "census_is_secure_boot_enabled"),
]

# Screening thresholds and the catch-all level for collapsed categories.
MAX_NULL_RATIO = 0.4
MAX_LEVEL_SHARE = 0.85
MAX_TOP_SHARE = 0.85
MIN_TOP_SHARE = 0.05
KEEP_CUM_SHARE = 0.85
KEEP_MIN_SHARE = 0.05
OTHER_LEVEL = "zzz_others"

# Used-car listings: the 66 header names in file order.
LISTING_FIELDS: list[str] = [
    "vin", "back_legroom", "bed", "bed_height", "bed_length", "body_type", "cabin", "city",
    "city_fuel_economy", "combine_fuel_economy", "days_listed", "dealer_zip", "description",
    "engine_cylinders", "engine_displacement", "engine_type", "exterior_color", "fleet",
    "frame_damaged", "franchise_dealer", "franchise_make", "front_legroom", "fuel_tank_volume",
    "fuel_type", "has_accidents", "height", "highway_fuel_economy", "horsepower", "interior_color",
    "is_cab", "is_certified", "is_cpo", "is_new", "is_oemcpo", "latitude", "length", "listed_date",
    "listing_color", "listing_id", "longitude", "main_picture_url", "major_options", "make_name",
    "maximum_seating", "mileage", "model_name", "owner_count", "power", "price", "salvage",
    "savings_amount", "seller_rating", "sp_id", "sp_name", "theft_title", "torque", "transmission",
    "transmission_display", "trimid", "trim_name", "vehicle_damage_category", "wheel_system",
    "wheel_system_display", "wheelbase", "width", "year",
]

# Texts that mean "no value" in raw listing fields (NULL is missing too).
MISSING_TOKENS: list[str] = ["", " ", "-", "--"]

# Positions of the 20 numeric listing fields, some written with units.
LISTING_NUMERIC_POSITIONS: list[int] = [
    1, 8, 10, 14, 21, 22, 25, 26, 27, 34, 35, 39, 43, 44, 48, 50, 51, 63, 64, 65,
]

# Positions of the 8 true/false listing flags.
LISTING_FLAG_POSITIONS: list[int] = [17, 18, 19, 24, 29, 32, 49, 54]

# Units removed after a number, and the separators of the power and torque texts.
LISTING_UNITS: list[str] = ["in", "seats", "gal", "RPM"]
POWER_POSITION, POWER_SEPARATOR = 47, " hp @ "
TORQUE_POSITION, TORQUE_SEPARATOR = 55, " lb-ft @ "

# Dummy-coded listing fields: (position, vocabulary). The last slot catches unlisted values.
LISTING_VOCABULARIES: list[tuple[int, list[str]]] = [
    (5, ["Minivan", "Coupe", "Pickup Truck", "SUV / Crossover", "Hatchback", "Wagon", "Sedan",
         "Convertible", "Van", "Others"]),
    (23, ["Biodiesel", "Gasoline", "Electric", "Diesel", "Flex Fuel Vehicle", "Hybrid", "Others"]),
    (56, ["A", "Dual Clutch", "CVT", "M", "Others"]),
    (61, ["4WD", "FWD", "RWD", "4X2", "AWD", "Others"]),
    (62, ["Four-Wheel Drive", "Front-Wheel Drive", "4X2", "Rear-Wheel Drive", "All-Wheel Drive",
          "Others"]),
]

# Texts that set no dummy slot.
DUMMY_BLANKS: list[str] = ["", "-"]

# Listing fields the cleaner keeps as they are: numerics and flags, in file order.
LISTING_KEPT_POSITIONS: list[int] = sorted(LISTING_NUMERIC_POSITIONS + LISTING_FLAG_POSITIONS)

# Passengers: header word of the id field, and the quote file's field names.
PASSENGER_HEADER = "passenger_id"
QUOTE_FIELDS: list[str] = ["symbol", "trade_date", "open_px", "high_px", "low_px", "close_px", "volume"]

# The trial sample size taken from raw listing lines.
HEAD_SAMPLE_ROWS = 10_000
