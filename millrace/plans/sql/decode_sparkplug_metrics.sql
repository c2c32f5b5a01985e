SELECT seq, pos, system_name, browse_path, value_type, value_text, source_us FROM sparkplug_metrics
