SELECT plant, ts_text, reading, received_at FROM meter_readings
