CASE descripcion_estado
    WHEN 'timeout' THEN -1 WHEN 'error de conexion' THEN -2 WHEN 'error inesperado' THEN 0 ELSE status
END
