"""DuckDB SQL for the nested column queries. DuckDB's JSON parser is too lenient to validate JSON strings."""

FLAT_UPDATES = """
    SELECT update_id, customer_id, origin.app AS origin_app, origin.device.kind AS origin_device_kind,
           origin.device.build AS origin_device_build, origin.tags AS origin_tags
    FROM customer_updates"""
