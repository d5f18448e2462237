"""Join and grouping keys.

A POI (point of interest) is a location where foot traffic is counted. IDs are not unique across providers, so POI and
site keys always include the provider ID.
"""

POI_KEY = ["poi_id", "provider_id"]
SITE_KEY = ["site_id", "provider_id"]
REGION_KEY = ["country_code", "state_code"]
POI_DAY_KEY = ["poi_id", "provider_id", "calendar_dt"]
POI_WEEK_KEY = ["poi_id", "provider_id", "week_dt"]

# A slot is one hour at one POI, and a cell is one gender-age group in a slot.
SLOT_KEY = ["calendar_dt", "hour_local", "poi_id", "provider_id"]
CELL_KEY = ["calendar_dt", "hour_local", "poi_id", "provider_id", "target_group_id"]

# A peer group contains the cells whose keys differ only by POI.
PEER_KEY = ["calendar_dt", "hour_local", "provider_id", "target_group_id"]
