SELECT * FROM sensor_readings_raw WHERE day BETWEEN '2024-03-02' AND '2024-03-04'
