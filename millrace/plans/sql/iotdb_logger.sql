SELECT * FROM iotdb_records
