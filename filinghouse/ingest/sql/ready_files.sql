SELECT feed, object_key AS source_file, year, quarter FROM ($feed_file_manifest) WHERE status = 'ready'
