FROM file_tenants
