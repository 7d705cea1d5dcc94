SELECT client_id, pipeline_id, day, section FROM sections
