-- filter_split
SELECT * FROM dialogs WHERE split_entityid = '5b7f0c3e-2d4a-4e91-b8c6-1f0a9e3d7c52'
