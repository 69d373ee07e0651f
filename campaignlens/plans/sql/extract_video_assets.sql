-- Video assets with their video ids.
SELECT DISTINCT account_id, asset_id, video_id FROM asset WHERE asset_type = 'YOUTUBE_VIDEO'
