SELECT * FROM activity_detail_bronze
