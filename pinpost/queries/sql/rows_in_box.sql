FROM coords_raw WHERE {{in_box}}
